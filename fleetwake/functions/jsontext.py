"""Expressions for inspecting raw JSON where ``from_json`` alone is insufficient.

Parsing a value as a string loses its type: ``"1.5"`` and ``1.5`` become indistinguishable.
Prefixing every string literal with a tag before parsing preserves the distinction, while Spark's
parser still determines which input is valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    substring,
    when,
)

from fleetwake.functions.columns import ColumnOrName, as_column

STRING_TAG = "s"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# The closing quote is optional to avoid rescanning a truncated literal from each embedded quote.
_STRING_LITERAL = r"""(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""

# String literals that Spark's parser accepts as numbers.
NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON key and string value with ``STRING_TAG``."""
    return regexp_replace(text, _STRING_LITERAL, f"$1$3{STRING_TAG}$2$4")


def untag(tagged_value: Column) -> Column:
    """Strip the ``STRING_TAG`` prefix from a tagged key or string value."""
    return substr(tagged_value, lit(len(STRING_TAG) + 1))


def json_type(tagged_value: Column) -> Column:
    """Infer the type of a value in tagged JSON from its first character."""
    first_char = substring(tagged_value, 1, 1)
    return (
        when(tagged_value.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_not_number(tagged_value: Column) -> Column:
    """Check whether a tagged JSON value is invalid for a numeric field. Null input returns null."""
    non_finite_pattern = "|".join(rf"\Q{literal}\E" for literal in NON_FINITE_LITERALS)
    return tagged_value.rlike(
        rf"\A(?:[tf{{\[]|{STRING_TAG}(?!(?:{non_finite_pattern})\z))"
    )


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object's top-level fields into a map, preserving order and duplicate keys.

    Return null if the text cannot be parsed as an object.
    """
    return from_json(text, "map<string, string>")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return as_column(text).rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def unwrap(text: ColumnOrName) -> Column:
    """Unwrap one level of a single-object array or a JSON-encoded string."""
    text = as_column(text)
    is_single_object_array = text.rlike(
        rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\{{"
    ) & (size(from_json(text, "array<string>")) == 1)
    literal = regexp_extract(text, rf"\A{_WHITESPACE_PATTERN}(?:{_STRING_LITERAL})", 0)
    unquoted = get(from_json(concat(lit("["), literal, lit("]")), "array<string>"), 0)
    # The closing bracket can stay because the parser ignores trailing text after an object.
    return (
        when(
            is_single_object_array,
            regexp_replace(text, rf"\A{_WHITESPACE_PATTERN}\[", ""),
        )
        .when(literal != "", unquoted)
        .otherwise(text)
    )
