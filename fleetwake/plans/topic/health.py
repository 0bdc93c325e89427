"""Topic health checks: offset gaps, traffic, message keys, out-of-order events and clock skew."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    octet_length,
    struct,
    when,
)

from fleetwake.functions.clock import (
    date_of,
    hour_start,
    seconds_between,
    time_bucket_index,
    slot_start,
)
from fleetwake.functions.columns import or_zero
from fleetwake.operators.arrivals import (
    MAX_CLOCK_SKEW_SECONDS,
    MAX_DELAY_SECONDS,
    has_plausible_event_time,
    decode_timed_events,
)
from fleetwake.operators.codec import decode_events, key_text
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.quantiles import percentile_position, rank_values, values_at
from fleetwake.operators.slices import KeySlices
from fleetwake.operators.validate import require_offsets
from fleetwake.schema import MESSAGE_POSITION_COLUMNS
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import materialize

# Matches the consumer's default trigger interval, so a burst is what one micro-batch must handle.
BURST_SECONDS = 5
# Transit delay can only make a clock look slow, so estimate its offset above the median.
CLOCK_PERCENTILE = 75


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    offsets = require_offsets(messages).select(*MESSAGE_POSITION_COLUMNS, "timestamp")
    slices = KeySlices.fit(offsets, ["partition"], "offset")
    first_missing = col("previous.offset") + 1
    return (
        slices.with_previous(offsets, ["timestamp"])
        .filter(first_missing < col("offset"))
        .select(
            "partition",
            first_missing.alias("first_missing"),
            (col("offset") - 1).alias("last_missing"),
            (col("offset") - first_missing).alias("n_missing"),
            col("previous.timestamp").alias("time_before"),
            col("timestamp").alias("time_after"),
        )
    )


def hourly_traffic(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak burst and share of traffic per partition and hour."""
    message_bytes = or_zero(octet_length("key")).cast("long") + or_zero(
        octet_length("value")
    )
    time_bucket = time_bucket_index("timestamp", BURST_SECONDS).alias("slot")
    bursts = messages.groupBy("partition", time_bucket).agg(
        count("*").alias("n_messages"),
        F.sum(message_bytes).alias("n_bytes"),
        F.max(message_bytes).alias("max_bytes"),
    )
    hour = hour_start(slot_start("slot", BURST_SECONDS)).alias("hour_start")
    hourly_stats = bursts.groupBy("partition", hour).agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.max("n_messages").alias("peak_5s"),
    )
    hourly_total = F.sum("n_messages").over(Window.partitionBy("hour_start"))
    return hourly_stats.withColumn("hour_share", col("n_messages") / hourly_total)


def key_faults(messages: DataFrame) -> DataFrame:
    """Return one row per message and key fault.

    A key is faulty if it is missing, differs from the event id, or appears in multiple partitions.
    """
    multi_partition_keys = (
        messages.filter(isnotnull("key"))
        .groupBy("key")
        .agg((F.min("partition") < F.max("partition")).alias("is_split"))
        .filter("is_split")
    )
    decode_ids = partial(
        decode_events, fields=["id"], carry=[*MESSAGE_POSITION_COLUMNS, "key"]
    )
    faults = array(
        when(isnull("key"), "no_key").when(key_text() != col("id"), "wrong_key"),
        when(col("is_split"), "split_key"),
    )
    return (
        lookup_join(
            messages,
            multi_partition_keys,
            ["key"],
            "left",
            MESSAGE_POSITION_COLUMNS,
            decode_ids,
        )
        .select(*MESSAGE_POSITION_COLUMNS, explode(faults).alias("fault"), "id")
        .filter(isnotnull("fault"))
    )


def arrival_disorder(messages: DataFrame) -> DataFrame:
    """Compute the number of out-of-order events and their maximum lateness per device."""
    arrivals = materialize(
        decode_timed_events(messages, ["device_id"])
        .filter(isnotnull("device_id") & has_plausible_event_time())
        .withColumn("arrival", struct("message_time", *MESSAGE_POSITION_COLUMNS))
        .select("device_id", "arrival", "event_time")
    )
    slices = KeySlices.fit(arrivals, ["device_id"], "arrival")
    is_out_of_order = col("event_time") < col("latest")
    lateness_seconds = when(is_out_of_order, seconds_between("event_time", "latest"))
    return (
        slices.with_earlier_max(arrivals, "latest", "event_time")
        .groupBy("device_id")
        .agg(
            count("*").alias("n_events"),
            count_if(is_out_of_order).alias("n_behind"),
            or_zero(F.max(lateness_seconds)).alias("max_behind_seconds"),
        )
    )


def clock_offsets(messages: DataFrame) -> DataFrame:
    """Estimate the clock offset in seconds per device and message date; positive means ahead.

    A device that delivers nearly all of a day's events late is indistinguishable from one with a
    slow clock.
    """
    group_keys = ["device_id", "message_date"]
    time_diffs = materialize(
        decode_timed_events(messages, ["device_id"])
        .filter(isnotnull("device_id") & isnotnull("event_time"))
        .withColumn("message_date", date_of("message_time"))
        .select(
            *group_keys, seconds_between("message_time", "event_time").alias("lead")
        )
    )
    clock_offset = col("offset_seconds")
    status = (
        when(clock_offset > MAX_CLOCK_SKEW_SECONDS, "ahead")
        .when(clock_offset < -MAX_DELAY_SECONDS, "behind")
        .otherwise("ok")
    )
    estimate = values_at(
        "lead", {"offset_seconds": percentile_position(CLOCK_PERCENTILE)}
    )
    ranked = rank_values(time_diffs, group_keys, "lead").groupBy(*group_keys)
    return ranked.agg(F.sum("n_rows").alias("n_events"), *estimate).withColumn(
        "status", status
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offsets that the consumer silently skips."""
    return offset_gaps(read_table(spark, data_dir, "topic_messages"))


def partition_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition volume, bursts and skew, to size the consumer."""
    return hourly_traffic(read_table(spark, data_dir, "topic_messages"))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages whose key is missing, mismatched or present in multiple partitions."""
    return key_faults(read_table(spark, data_dir, "topic_messages"))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each device's events arrive."""
    return arrival_disorder(read_table(spark, data_dir, "topic_messages"))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock offset, so that its event times can be corrected."""
    return clock_offsets(read_table(spark, data_dir, "topic_messages"))
