"""Jump detection, mileage and resampling, based on the legs between consecutive fixes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, when

from fleetwake.functions.clock import (
    date_of,
    micros_between,
    time_bucket_index,
    slot_start,
)
from fleetwake.functions.columns import or_zero
from fleetwake.functions.geo import wrap_longitude
from fleetwake.plans.tracks.fixes import (
    MAX_GAP_SECONDS,
    MAX_PLAUSIBLE_KMH,
    POSITION,
    build_device_legs,
    is_within_max_gap,
)
from fleetwake.sources.tables import read_table

# A shorter leg may be receiver noise, regardless of its implied speed.
MIN_JUMP_METRES = 500

_MINUTE_SECONDS = 60


def is_jump() -> Column:
    """Check whether a leg exceeds both ``MIN_JUMP_METRES`` and ``MAX_PLAUSIBLE_KMH``."""
    return (col("distance_m") > MIN_JUMP_METRES) & (
        col("implied_kmh") > MAX_PLAUSIBLE_KMH
    )


def jumps(legs: DataFrame) -> DataFrame:
    """Return the legs that are implausible position jumps."""
    return legs.filter(is_jump()).select(
        "device_id",
        col("previous.event_time").alias("from_time"),
        col("event_time").alias("to_time"),
        "distance_m",
        "implied_kmh",
    )


def daily_distance(legs: DataFrame) -> DataFrame:
    """Sum leg distance and duration per device and date, excluding gaps and implausible speeds."""
    is_valid_leg = (col("seconds") <= MAX_GAP_SECONDS) & (
        col("implied_kmh") <= MAX_PLAUSIBLE_KMH
    )
    return legs.groupBy("device_id", date_of("event_time").alias("event_date")).agg(
        count("*").alias("n_fixes"),
        count_if(is_valid_leg).alias("n_legs"),
        or_zero(F.sum(when(is_valid_leg, col("distance_m")))).alias("distance_m"),
        or_zero(F.sum(when(is_valid_leg, col("seconds")))).alias("tracked_seconds"),
    )


def positions_by_minute(legs: DataFrame) -> DataFrame:
    """Resample each device's positions to whole minutes, without filling reporting gaps.

    Coordinates are interpolated linearly, taking the shorter path across the antimeridian.
    """
    start = col("previous.event_time")
    end = col("event_time")
    minute = col("minute")
    last_bucket = time_bucket_index(end, _MINUTE_SECONDS)
    exact_bucket = when(slot_start(last_bucket, _MINUTE_SECONDS) == end, last_bucket)
    first_bucket = when(
        is_within_max_gap(start, end), time_bucket_index(start, _MINUTE_SECONDS) + 1
    )
    buckets = when(col("first") <= col("last"), sequence("first", "last"))
    resampled = (
        legs.withColumns(
            {"first": first_bucket.otherwise(exact_bucket), "last": last_bucket}
        )
        .withColumn("minute", explode(buckets))
        .withColumn("minute", slot_start(minute, _MINUTE_SECONDS))
        .withColumn("share", micros_between(start, minute) / micros_between(start, end))
    )
    from_lat, from_lon = (col(f"previous.{name}").cast("double") for name in POSITION)
    to_lat, to_lon = (col(name).cast("double") for name in POSITION)
    latitude = from_lat + (to_lat - from_lat) * col("share")
    longitude = wrap_longitude(
        from_lon + wrap_longitude(to_lon - from_lon) * col("share")
    )
    is_interpolated = minute != end
    return resampled.select(
        "device_id",
        "minute",
        when(is_interpolated, latitude).otherwise(to_lat).alias("latitude"),
        when(is_interpolated, longitude).otherwise(to_lon).alias("longitude"),
        is_interpolated.alias("interpolated"),
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible position jumps that a per-row range check cannot detect."""
    return jumps(build_device_legs(read_table(spark, data_dir, "stored_locations")))


def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily mileage."""
    return daily_distance(
        build_device_legs(read_table(spark, data_dir, "stored_locations"))
    )


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular reports to one position per device and minute."""
    return positions_by_minute(
        build_device_legs(read_table(spark, data_dir, "stored_locations"))
    )
