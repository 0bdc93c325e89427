"""Jobs built on Spark's native streaming aggregation.

Partial aggregation runs within each task before the shuffle, so hot keys do not cause skew, and
each micro-batch updates state only for the keys it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    window,
)

from fleetwake.functions.rules import has_valid_position, usable_speed
from fleetwake.operators.arrivals import has_plausible_event_time, decode_timed_events
from fleetwake.operators.codec import decode_events
from fleetwake.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from fleetwake.sources.batches import BatchTable
from fleetwake.sources.topics import stream_messages
from fleetwake.sources.upserts import UpsertTable
from fleetwake.streaming.consumer import MicroBatchWriter
from fleetwake.streaming.runner import StreamJob, StreamSettings, start_foreach_batch

POSITION_FIELDS = ("id", "latitude", "longitude", "speed", "direction", "vehicle_type")

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"

# Minimum estimated share of all messages for a device to be reported. The sketch error is under
# 0.1% of the total, so every device above 0.5% is reported and none below 0.25%.
HEAVY_HITTER_THRESHOLD = 0.00375
SKETCH_COUNTERS = 3_000


def _start_upserts(
    kind: str, updates: DataFrame, keys: Sequence[str], settings: StreamSettings
) -> StreamJob:
    table = UpsertTable(updates.sparkSession, settings.output, updates.schema, keys)
    return StreamJob(
        start_foreach_batch(kind, updates, table.upsert, settings, "update"), table.read
    )


def start_latest_positions(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Upsert each device's latest valid position. A late event never overwrites a newer one."""
    latest = F.max(
        struct(
            "event_time", "message_time", *MESSAGE_POSITION_COLUMNS, *POSITION_FIELDS
        )
    )
    positions = (
        decode_timed_events(messages, ["device_id", *POSITION_FIELDS])
        .filter(
            isnotnull("device_id") & has_valid_position() & has_plausible_event_time()
        )
        .groupBy("device_id")
        .agg(latest.alias("newest"))
        .select("device_id", "newest.*")
        .select("device_id", "event_time", *POSITION_FIELDS)
    )
    return _start_upserts("positions", positions, ["device_id"], settings)


def start_window_activity(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Aggregate event counts and speeds per vehicle type over sliding event-time windows."""
    speed = usable_speed()
    activity = (
        decode_timed_events(messages, ["vehicle_type", "speed"])
        .groupBy(window("event_time", WINDOW_LENGTH, WINDOW_SLIDE), "vehicle_type")
        .agg(
            count("*").alias("n_events"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    flattened = activity.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return _start_upserts(
        "activity", flattened, ["window_start", "vehicle_type"], settings
    )


def start_deduplicating_consumer(
    messages: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Ingest events with a non-null id, dropping duplicates however far apart they arrive.

    ``dropDuplicates`` would shuffle every copy of an event to one task. Instead, an aggregate
    tracks the timestamps of the first and last batch containing the event, which is new if they
    are equal. Spark checkpoints batch timestamps with the offsets, so replays are deterministic.
    """
    new_events = (
        decode_events(messages)
        .filter(isnotnull("id"))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    spark = messages.sparkSession
    table = BatchTable(
        spark, settings.output, new_events.schema, settings.files_per_batch
    )
    query = start_foreach_batch(
        "distinct-events", new_events, MicroBatchWriter(table), settings, "update"
    )
    return StreamJob(query, table.read)


def start_heavy_devices(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Track the topic's heavy-hitter devices with a single fixed-size frequent-items sketch."""
    top_k_expr = (
        f"approx_top_k(device_id, {int(2 / HEAVY_HITTER_THRESHOLD)}, {SKETCH_COUNTERS})"
    )
    summary = (
        decode_events(messages, ["device_id"])
        .filter(isnotnull("device_id"))
        .agg(expr(top_k_expr).alias("top"), count("*").alias("n_total"))
        .withColumn("scope", lit("topic"))
    )
    job = _start_upserts("heavy-devices", summary, ["scope"], settings)

    def read_heavy_hitters() -> DataFrame:
        estimates = job.read().select(
            inline("top").alias("device_id", "est_messages"), "n_total"
        )
        return estimates.filter(
            col("est_messages") >= HEAVY_HITTER_THRESHOLD * col("n_total")
        )

    return StreamJob(job.query, read_heavy_hitters)


def upsert_latest_positions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update and return the table of last known positions."""
    settings = StreamSettings.catch_up(spark, work_dir)
    return start_latest_positions(stream_messages(spark, data_dir), settings).wait()


def stream_window_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update and return the activity metrics per ten-minute window."""
    settings = StreamSettings.catch_up(spark, work_dir)
    return start_window_activity(stream_messages(spark, data_dir), settings).wait()


def stream_drop_resent_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, dropping duplicates caused by retries, and return the table."""
    settings = StreamSettings.catch_up(spark, work_dir)
    events = start_deduplicating_consumer(
        stream_messages(spark, data_dir), settings
    ).wait()
    return events.select(*EVENT_FIELDS)


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the devices that send more than about 0.4% of all messages."""
    settings = StreamSettings.catch_up(spark, work_dir)
    return start_heavy_devices(stream_messages(spark, data_dir), settings).wait()
