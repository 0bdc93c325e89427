"""Diagnostics and recovery for payload data that the consumer's permissive parser hides or drops."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    explode,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from fleetwake.functions.clock import date_of
from fleetwake.functions.columns import pushdown_barrier, none_null
from fleetwake.functions.jsontext import (
    NON_FINITE_LITERALS,
    is_blank,
    json_type,
    members,
    tag_strings,
    untag,
    unwrap,
)
from fleetwake.operators.codec import decode_events, diagnose_payloads, payload_text
from fleetwake.schema import (
    EVENT_FIELDS,
    MESSAGE_POSITION_COLUMNS,
    NUMBER_FIELDS,
    STORED_NUMBER,
)
from fleetwake.sources.tables import read_table
from fleetwake.sources.versions import VersionedTable
from fleetwake.sources.workspace import resolve_work_dir

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def payload_statuses(messages: DataFrame) -> DataFrame:
    """Return each message's payload size and status: ``complete`` or the first failure reason."""
    parsed = diagnose_payloads(messages, carry=[*MESSAGE_POSITION_COLUMNS, "value"])
    n_fields = sum(isnotnull(name).cast("int") for name in EVENT_FIELDS)
    status = (
        when(isnull("value"), "no_value")
        .when(n_fields == len(EVENT_FIELDS), "complete")
        .when(is_blank(payload_text()), "empty")
        .when(col("malformed"), "malformed")
        .when(col("wrong_type"), "wrong_type")
        .otherwise("incomplete")
    )
    return parsed.select(
        *MESSAGE_POSITION_COLUMNS,
        status.alias("status"),
        n_fields.alias("n_fields"),
        octet_length("value").cast("long").alias("n_bytes"),
        is_valid_utf8(payload_text()).alias("valid_utf8"),
    )


def recover_events(messages: DataFrame) -> DataFrame:
    """Recover complete events from messages that the consumer cannot fully parse.

    The fallback parser unwraps one enclosing array or string, matches field names
    case-insensitively, and accepts quoted decimal numbers. It is slower, so it runs only on
    incomplete messages.
    """
    decoded = decode_events(messages, carry=[*MESSAGE_POSITION_COLUMNS, "value"])
    entries = map_entries(members(unwrap(payload_text())))
    fields = {name: _recover_field(col("entries"), name) for name in EVENT_FIELDS}
    return (
        decoded.filter(~none_null(EVENT_FIELDS))
        .select(*MESSAGE_POSITION_COLUMNS, entries.alias("entries"))
        .select(*MESSAGE_POSITION_COLUMNS, pushdown_barrier(**fields))
        .filter(none_null(EVENT_FIELDS))
    )


def _recover_field(entries: Column, name: str) -> Column:
    def matches_ignore_case(entry: Column) -> Column:
        return (
            translate(entry.key, string.ascii_uppercase, string.ascii_lowercase) == name
        )

    matches = concat(
        F.filter(entries, matches_ignore_case),
        F.filter(entries, lambda e: e.key == name),
    )
    text = try_element_at(matches, lit(-1))["value"]  # Exact matches take precedence.
    if name not in NUMBER_FIELDS:
        return text
    # The parser returns an unquoted NaN or Infinity wrapped in quotes.
    non_finite_tokens = [
        *NON_FINITE_LITERALS,
        *(f'"{token}"' for token in NON_FINITE_LITERALS),
    ]
    is_number = text.rlike(_DECIMAL_NUMBER) | text.isin(non_finite_tokens)
    return when(is_number, btrim(text, lit('"')).try_cast(STORED_NUMBER))


def field_usage(messages: DataFrame) -> DataFrame:
    """Return the message count and first-seen time per date, top-level field name and JSON type.

    Messages are pre-aggregated by payload schema (field names and types). There are few distinct
    schemas, so only a few rows need to be exploded.
    """
    first_chars = transform(map_values("members"), lambda value: substring(value, 1, 1))
    schema_counts = (
        messages.select(
            "timestamp", members(tag_strings(payload_text())).alias("members")
        )
        .groupBy(
            date_of("timestamp").alias("message_date"),
            map_keys("members").alias("names"),
            first_chars.alias("initials"),
        )
        .agg(count("*").alias("n_messages"), F.min("timestamp").alias("first_seen"))
    )

    def describe_field(name: Column, index: Column) -> Column:
        field_type = json_type(get("initials", index))
        return struct(
            untag(name).alias("field_name"), index, field_type.alias("json_type")
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~field.field_name.eqNullSafe(get("fields", index + 1)["field_name"])

    return (
        schema_counts.withColumn(
            "fields", sort_array(transform("names", describe_field))
        )
        .withColumn("field", explode(F.filter("fields", is_last_occurrence)))
        .groupBy("message_date", "field.field_name", "field.json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each retained message as the consumer would, without writing any output."""
    return decode_events(
        read_table(spark, data_dir, "topic_messages"), carry=MESSAGE_POSITION_COLUMNS
    )


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message parses to a complete event and, if not, why."""
    return payload_statuses(read_table(spark, data_dir, "topic_messages"))


def salvage_rejected_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the events recovered by the fallback parser to ``<work_dir>/salvaged``."""
    table = VersionedTable(spark, f"{resolve_work_dir(spark, work_dir)}/salvaged")
    return table.replace(recover_events(read_table(spark, data_dir, "topic_messages")))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that producers actually send, which a fixed schema would hide."""
    return field_usage(read_table(spark, data_dir, "topic_messages"))
