"""Per-device sessionization and silence alerts, updated as late messages arrive.

Spark's session windows require a watermark and cannot retract a session, so the output table
serves as the state instead. Each batch is merged with the stored spans of its devices, and only
changed rows are written. The table is partitioned by date, so a batch reads only the spans near
its own timestamps, regardless of how much history is stored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lag, lead, least, lit, when
from pyspark.sql.types import StructType

from fleetwake.functions.clock import MICROS_PER_SECOND, epoch_micros, interval
from fleetwake.functions.rules import usable_speed
from fleetwake.operators.arrivals import decode_timed_events
from fleetwake.operators.codec import decode_events
from fleetwake.operators.keys import join_null_safe
from fleetwake.operators.spans import merge_spans, to_spans
from fleetwake.sources.topics import stream_messages
from fleetwake.sources.upserts import UpsertTable
from fleetwake.sources.workspace import cached
from fleetwake.streaming.runner import StreamJob, StreamSettings, start_foreach_batch

SESSION_GAP_SECONDS = 1_800
SILENCE_SECONDS = 3_600

_SPAN_SCHEMA = "device_id string, first_time timestamp_ntz, last_time timestamp_ntz"
_SPAN_KEY = ("device_id", "first_time")


def start_device_sessions(
    messages: DataFrame,
    settings: StreamSettings,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamJob:
    """Maintain event-time sessions per device. Late events can extend or merge sessions."""
    schema = StructType.fromDDL(f"{_SPAN_SCHEMA}, n_events bigint, max_speed float")
    period_columns = ("first_time", "last_time")
    table = UpsertTable(
        messages.sparkSession, settings.output, schema, _SPAN_KEY, period=period_columns
    )
    gap = interval(gap_seconds)
    aggregations = (
        F.sum("n_events").alias("n_events"),
        F.max("max_speed").alias("max_speed"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            to_spans(batch_df, "device_id", "event_time", gap_seconds, *aggregations)
        ) as spans:
            devices = spans.select("device_id").distinct()
            time_bounds = (col("first_time") - gap, col("last_time") + gap)
            existing_df = table.read_near(spans, *time_bounds, batch_id).join(
                devices, "device_id", "semi"
            )
            merged_df = merge_spans(
                existing_df.unionByName(spans), "device_id", gap_seconds, *aggregations
            )
            table.exchange(existing_df, merged_df, batch_id)

    events = (
        decode_timed_events(messages, ["device_id", "speed"])
        .filter(isnotnull("device_id") & isnotnull("event_time"))
        .withColumns({"n_events": lit(1), "max_speed": usable_speed()})
        .select("device_id", "event_time", "n_events", "max_speed")
    )
    return StreamJob(
        start_foreach_batch("sessions", events, upsert_batch, settings), table.read
    )


def start_silence_alerts(
    messages: DataFrame,
    settings: StreamSettings,
    silence_seconds: int = SILENCE_SECONDS,
) -> StreamJob:
    """Maintain an alert for each period of device silence, open until the device's next message.

    Stream time is the latest message timestamp, so a message from one device can trigger an alert
    for another. Messages without a device ID are stored as spans with a null ``device_id``. They
    advance stream time but have no alerts of their own.

    A span's partition range includes the gaps on both sides, so a message's adjacent spans can be
    looked up by its own date. Each device's latest span is open-ended. All open-ended spans share
    one partition, which therefore holds the latest timestamp and every alert that can still fire.
    """
    schema = StructType.fromDDL(
        f"{_SPAN_SCHEMA}, heard_before timestamp_ntz, heard_again timestamp_ntz, is_alert boolean"
    )
    period_columns = ("heard_before", "heard_again")
    table = UpsertTable(
        messages.sparkSession, settings.output, schema, _SPAN_KEY, period=period_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                to_spans(batch_df, "device_id", "message_time", silence_seconds)
            ) as spans,
            cached(
                table.read_near(spans, "first_time", "last_time", batch_id)
            ) as stored_spans,
        ):
            end_times = stored_spans.select("last_time").union(
                spans.select("last_time")
            )
            stream_time_micros = lit(
                end_times.agg(epoch_micros(F.max("last_time"))).first()[0]
            ).cast("long")
            is_timed_out = isnotnull("device_id") & (
                stream_time_micros - epoch_micros("last_time")
                > silence_seconds * MICROS_PER_SECOND
            )
            new_alerts = stored_spans.filter(~col("is_alert") & is_timed_out)
            devices = (
                spans.select("device_id")
                .union(new_alerts.select("device_id"))
                .distinct()
            )
            existing_df = join_null_safe(stored_spans, devices, ["device_id"], "semi")
            combined_df = existing_df.unionByName(spans, allowMissingColumns=True)
            merged_df = _merge_and_link_spans(combined_df, silence_seconds).withColumn(
                "is_alert", is_timed_out
            )
            table.exchange(existing_df, merged_df, batch_id)

    def read_alerts() -> DataFrame:
        alerts = table.read().filter("is_alert")
        return alerts.select(
            "device_id", col("last_time").alias("last_heard"), "heard_again"
        )

    events = decode_events(messages, ["device_id"], carry=["message_time"])
    return StreamJob(
        start_foreach_batch("silence", events, upsert_batch, settings), read_alerts
    )


def _merge_and_link_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans and link each to the previous and next, using adjacent rows or stored links."""
    prev_end = col("heard_before")
    next_start = col("heard_again")
    aggregations = (
        F.min(prev_end).alias("heard_before"),
        F.max(next_start).alias("heard_again"),
    )
    device_window = Window.partitionBy("device_id").orderBy("first_time")
    return merge_spans(spans, "device_id", gap_seconds, *aggregations).withColumns(
        {
            "heard_before": greatest(
                lag("last_time").over(device_window),
                when(prev_end < col("first_time"), prev_end),
            ),
            "heard_again": least(
                lead("first_time").over(device_window),
                when(next_start > col("last_time"), next_start),
            ),
        }
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the available messages and return the updated device sessions."""
    settings = StreamSettings.catch_up(spark, work_dir)
    return start_device_sessions(stream_messages(spark, data_dir), settings).wait()


def stream_silent_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the available messages and return all silence alerts, both open and closed."""
    settings = StreamSettings.catch_up(spark, work_dir)
    return start_silence_alerts(stream_messages(spark, data_dir), settings).wait()
