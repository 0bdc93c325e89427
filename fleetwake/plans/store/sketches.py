"""Approximate queries over the stored table, using sketches and Bloom filters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from fleetwake.functions.clock import date_of
from fleetwake.functions.columns import is_finite
from fleetwake.operators.arrivals import with_event_time
from fleetwake.operators.bloom import build_bloom_filter, with_membership
from fleetwake.operators.codec import decode_events
from fleetwake.plans.tracks.fixes import MOVING_KMH
from fleetwake.schema import MESSAGE_POSITION_COLUMNS
from fleetwake.sources.tables import read_table
from fleetwake.sources.versions import VersionedTable
from fleetwake.sources.workspace import resolve_work_dir

# 2 ** 14 registers: at most 16 KB per date, with a standard error of 0.8%.
HLL_PRECISION = 14
SPEED_PERCENTILES = (50, 85, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000


def build_daily_device_sketches(stored: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of device ids for each write date."""
    # Hash the ids because the sketch skips empty strings, which are valid ids.
    device_hash = when(isnotnull("device_id"), xxhash64("device_id"))
    return stored.groupBy(date_of("written_at").alias("written_date")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(device_hash, HLL_PRECISION).alias("devices"),
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct device counts for each date.

    The window is not partitioned, as there is only one small row per date.
    """
    date_window = Window.orderBy(unix_date("written_date"))

    def estimate_devices_since(start_offset: int) -> Column:
        window = date_window.rangeBetween(start_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("devices").over(window))

    return sketches.select(
        "written_date",
        "n_rows",
        hll_sketch_estimate("devices").alias("day_devices"),
        estimate_devices_since(-6).alias("week_devices"),
        estimate_devices_since(Window.unboundedPreceding).alias("total_devices"),
    )


def estimate_speed_quantiles(stored: DataFrame) -> DataFrame:
    """Estimate speed percentiles of moving vehicles, by vehicle type and hour of the day."""
    moving = stored.filter(is_finite("speed") & (col("speed") >= MOVING_KMH))
    percentiles = percentile_approx(
        col("speed").cast("double"), [p / 100 for p in SPEED_PERCENTILES], RANK_ACCURACY
    )
    return (
        with_event_time(moving)
        .filter(isnotnull("event_time"))
        .groupBy("vehicle_type", hour("event_time").alias("hour_of_day"))
        .agg(
            count("*").alias("n_values"),
            *(percentiles[i].alias(f"p{p}") for i, p in enumerate(SPEED_PERCENTILES)),
        )
    )


def flag_possibly_stored(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """For each message with an id, flag whether ``bloom_filter`` might contain that id."""

    def decode_ids(df: DataFrame) -> DataFrame:
        return decode_events(df, ["id"], carry=MESSAGE_POSITION_COLUMNS).filter(
            isnotnull("id")
        )

    flagged = with_membership(
        messages, "id", bloom_filter, MESSAGE_POSITION_COLUMNS, decode_ids
    )
    return flagged.withColumnRenamed("is_member", "maybe_stored")


def approx_active_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate active devices from daily sketches, saved in ``<work_dir>/device_sketches``."""
    table = VersionedTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/device_sketches"
    )
    stored = read_table(spark, data_dir, "stored_locations")
    return estimate_active_devices(table.replace(build_daily_device_sketches(stored)))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles for each vehicle type and hour of the day."""
    return estimate_speed_quantiles(read_table(spark, data_dir, "stored_locations"))


def approx_already_stored(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Identify definitely new messages using a Bloom filter saved in ``<work_dir>/stored_ids``."""
    table = VersionedTable(spark, f"{resolve_work_dir(spark, work_dir)}/stored_ids")
    bloom_filter = table.replace(
        build_bloom_filter(read_table(spark, data_dir, "stored_locations"), "id")
    )
    return flag_possibly_stored(
        read_table(spark, data_dir, "topic_messages"), bloom_filter
    )
