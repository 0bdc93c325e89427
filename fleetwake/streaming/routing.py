"""Streaming consumers that route each message to one of two tables.

Writes to both tables are idempotent by batch ID. If the job fails between the two writes, the
replay performs only the missing write, so each message is written exactly once to a single table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from fleetwake.functions.clock import date_of, seconds_between
from fleetwake.functions.columns import all_null
from fleetwake.functions.rules import first_invalid_field
from fleetwake.operators.arrivals import (
    MAX_CLOCK_SKEW_SECONDS,
    MAX_DELAY_SECONDS,
    decode_timed_events,
)
from fleetwake.operators.codec import decode_events
from fleetwake.schema import (
    EVENT_FIELDS,
    MESSAGE_POSITION_COLUMNS,
    NUMBER_FIELDS,
    PRODUCED_NUMBER,
    STORED_NUMBER,
)
from fleetwake.sources.batches import BatchTable, DatedTable
from fleetwake.sources.topics import stream_messages
from fleetwake.sources.workspace import cached
from fleetwake.streaming.consumer import BatchReporter, log_batch
from fleetwake.streaming.runner import StreamJob, StreamSettings, start_foreach_batch


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate messages, adding a failure ``reason`` that is null for valid events.

    Numeric fields are validated before being downcast for storage. The raw ``key`` and ``value``
    are retained only for invalid messages.
    """
    raw_columns = ["key", "value"]
    events = decode_events(
        messages,
        carry=[*MESSAGE_POSITION_COLUMNS, *raw_columns],
        number_type=PRODUCED_NUMBER,
    )
    reason = when(all_null(EVENT_FIELDS), "unreadable").otherwise(first_invalid_field())
    return events.withColumn("reason", reason).withColumns(
        {
            **{name: when(isnotnull("reason"), col(name)) for name in raw_columns},
            **{name: col(name).cast(STORED_NUMBER) for name in NUMBER_FIELDS},
        }
    )


def start_validating_consumer(
    messages: DataFrame, settings: StreamSettings, report: BatchReporter = log_batch
) -> StreamJob:
    """Write valid events to ``<output>/table`` and invalid messages to ``<output>/dead_letter``."""
    spark = messages.sparkSession
    validated_df = validate_messages(messages)
    columns_by_table = {
        "table": EVENT_FIELDS,
        "dead_letter": ("key", "value", "reason"),
    }
    tables = {
        name: BatchTable(
            spark,
            f"{settings.output}/{name}",
            validated_df.select(*MESSAGE_POSITION_COLUMNS, *columns).schema,
            settings.files_per_batch if name == "table" else None,
        )
        for name, columns in columns_by_table.items()
    }
    filters_by_table = {"table": isnull("reason"), "dead_letter": isnotnull("reason")}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts = {
                name: table.append(batch_df.filter(filters_by_table[name]), batch_id)
                for name, table in tables.items()
            }
        report(batch_id, counts)

    def read_output() -> DataFrame:
        valid_df, dead_letter_df = (
            table.read().withColumn("destination", lit(name))
            for name, table in tables.items()
        )
        return valid_df.unionByName(dead_letter_df, allowMissingColumns=True)

    return StreamJob(
        start_foreach_batch("valid-events", validated_df, write_batch, settings),
        read_output,
    )


def route_by_delay(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``delay_seconds`` and ``route`` columns.

    The delay is relative to each message's own timestamp, so routing is independent of other
    messages.
    """
    delay = col("delay_seconds")
    route = (
        when(delay.isNull(), "undated")
        .when(delay < -MAX_CLOCK_SKEW_SECONDS, "future")
        .when(delay > MAX_DELAY_SECONDS, "late")
        .otherwise("on_time")
    )
    return (
        decode_timed_events(messages, EVENT_FIELDS)
        .withColumn("delay_seconds", seconds_between("event_time", "message_time"))
        .withColumns({"route": route, "event_date": date_of("event_time")})
    )


def start_late_event_router(
    messages: DataFrame, settings: StreamSettings, report: BatchReporter = log_batch
) -> StreamJob:
    """Write on-time events to ``<output>/on_time`` by date, and the rest to ``<output>/aside``."""
    spark = messages.sparkSession
    routed_df = route_by_delay(messages)
    on_time_table = DatedTable(
        spark, f"{settings.output}/on_time", routed_df.schema, "event_date"
    )
    quarantine_table = BatchTable(spark, f"{settings.output}/aside", routed_df.schema)
    is_on_time = col("route") == "on_time"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            n_rows = batch_df.count()
            on_time_table.append(batch_df.filter(is_on_time), batch_id)
            n_quarantined = quarantine_table.append(
                batch_df.filter(~is_on_time), batch_id
            )
        report(batch_id, {"on_time": n_rows - n_quarantined, "aside": n_quarantined})

    def read_output() -> DataFrame:
        return on_time_table.read().unionByName(
            quarantine_table.read().select(*routed_df.columns)
        )

    return StreamJob(
        start_foreach_batch("punctual-events", routed_df, write_batch, settings),
        read_output,
    )


def ingest_with_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the topic with the producer's validation rules and return message destinations."""
    settings = StreamSettings.catch_up(spark, work_dir)
    output_df = start_validating_consumer(
        stream_messages(spark, data_dir), settings
    ).wait()
    return output_df.select(
        *MESSAGE_POSITION_COLUMNS, "destination", "reason", *EVENT_FIELDS
    )


def stream_route_late_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine late, future-dated and undated events, and return each message's route."""
    settings = StreamSettings.catch_up(spark, work_dir)
    output_df = start_late_event_router(
        stream_messages(spark, data_dir), settings
    ).wait()
    return output_df.select(
        *MESSAGE_POSITION_COLUMNS, "id", "event_time", "delay_seconds", "route"
    )
