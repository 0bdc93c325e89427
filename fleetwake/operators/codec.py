"""Serialize and deserialize events as keyed JSON messages, in batch or streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from fleetwake.functions.columns import ColumnOrName
from fleetwake.functions.jsontext import STRING_TAG, is_not_number, tag_strings
from fleetwake.schema import EVENT_FIELDS, STORED_NUMBER, event_schema

EMPTY_SCHEMA = StructType()
ADDABLE_TYPES = ("string", "float", "double", "boolean")


def encode_events(events: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Encode each event as a message with its id as ``key`` and nine fields as a JSON ``value``.

    The columns listed in ``headers`` are cast to strings and attached as message headers.
    """
    payload = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    columns = [
        col("id").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    ]
    if headers:
        entries = (
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in headers
        )
        columns.append(array(*entries).alias("headers"))
    return events.select(*columns)


def header(name: str) -> Column:
    """Return the named message header as a string."""
    return map_from_entries("headers")[name].cast("string")


def key_text() -> Column:
    """Return the message key as a string, preserving its bytes for exact comparison with an id."""
    return col("key").cast("string")


def payload_text() -> Column:
    """Return the message value as a string. Unlike ``decode``, the cast accepts invalid UTF-8."""
    return col("value").cast("string")


def decode_events(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    carry: Sequence[str] = (),
    number_type: DataType = STORED_NUMBER,
    added: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Decode each message into the ``carry`` passthrough columns, then the payload's ``fields``.

    Invalid payloads never raise. A payload with no parsable JSON object yields all nulls, and a
    non-numeric value in a numeric field nulls only that field. Include ``message_time`` in
    ``carry`` to keep the message's own ``timestamp``. Selecting fewer fields reduces parsing cost.

    ``added`` defines extra top-level fields of the ``ADDABLE_TYPES``, which follow the same rules.
    """
    diagnosed = diagnose_payloads(messages, fields, carry, number_type, added)
    return diagnosed.select(*carry, *fields, *added.names)


def diagnose_payloads(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    carry: Sequence[str] = (),
    number_type: DataType = STORED_NUMBER,
    added: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Decode like ``decode_events``, adding ``malformed`` and ``wrong_type`` to explain nulls.

    On a parse error, ``from_json`` returns partial results: fields of a malformed object, or the
    earlier value of a duplicate key. Only these corrupt records are parsed a second time, to
    inspect their raw values.
    """
    schema = StructType([*event_schema(number_type, fields), *added])
    fields = schema.names
    raw_schema = StructType(
        [StructField(STRING_TAG + name, StringType()) for name in fields]
    )
    parsed = (
        messages.withColumnRenamed("timestamp", "message_time")
        .select(*carry, _parse_once(payload_text(), schema, "_faulty"))
        .select(
            *carry,
            *fields,
            _parse_once(tag_strings("_faulty"), raw_schema, "_malformed")
        )
    )
    is_malformed = isnotnull("_malformed")
    non_string_fields = (field for field in schema if field.dataType != StringType())
    wrong_type_flags = {
        field.name: _has_wrong_type(field) for field in non_string_fields
    }
    values = (
        when(is_malformed | wrong_type_flags.get(name, False), None)
        .otherwise(col(name))
        .alias(name)
        for name in fields
    )
    any_wrong_type = array_max(array(lit(False), *wrong_type_flags.values()))
    return parsed.select(
        *carry,
        *values,
        is_malformed.alias("malformed"),
        any_wrong_type.alias("wrong_type")
    )


def _has_wrong_type(field: StructField) -> Column:
    raw_value = col(STRING_TAG + field.name)
    if field.dataType == BooleanType():
        return ~raw_value.isin("true", "false")
    return is_not_number(raw_value)


def _parse_once(
    json_col: ColumnOrName, schema: StructType, corrupt_record_col: str
) -> Column:
    """Parse JSON into columns, plus a corrupt record column holding the input if parsing fails.

    As in ``pushdown_barrier``, the generator stops pushed-down filters from reparsing the JSON.
    """
    parse_schema = StructType([*schema, StructField(corrupt_record_col, StringType())])
    parsed = from_json(
        json_col, parse_schema, {"columnNameOfCorruptRecord": corrupt_record_col}
    )
    return inline_outer(array(parsed))
