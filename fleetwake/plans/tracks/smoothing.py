"""Track smoothing: estimate true positions from noisy position, speed and heading readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetwake.functions.clock import epoch_micros
from fleetwake.functions.geo import (
    EARTH_RADIUS_M,
    KMH_PER_METRE_PER_SECOND,
    great_circle_m,
)
from fleetwake.functions.rules import in_range
from fleetwake.kernels.smoothing import CONTEXT_ROWS, smooth_batches
from fleetwake.operators.slices import SLICE
from fleetwake.plans.tracks.fixes import (
    MAX_GAP_SECONDS,
    MAX_PLAUSIBLE_KMH,
    POSITION,
    build_device_tracks,
)
from fleetwake.sources.tables import read_table

_SMOOTHED = ("smoothed_latitude", "smoothed_longitude")


def smooth_fixes(stored: DataFrame) -> DataFrame:
    """Return each fix with its smoothed position, displacement and ``is_stray`` outlier flag.

    Each estimate uses a fixed number of neighbouring fixes. Each slice of a high-volume device is
    padded with that many rows from adjacent slices, so the result does not depend on the slice
    boundaries.
    """
    valid_speed = when(col("speed").between(0, MAX_PLAUSIBLE_KMH), col("speed"))
    fixes, slices = build_device_tracks(
        stored,
        metres_per_second=valid_speed / KMH_PER_METRE_PER_SECOND,
        heading=when(in_range("direction"), col("direction")),
    )
    partition_keys = ["device_id", SLICE]
    sorted_fixes = (
        slices.label_with_margin(fixes, CONTEXT_ROWS)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "event_time")
        .withColumn("micros", epoch_micros("event_time"))
    )
    smooth_partition = partial(
        smooth_batches,
        track_columns=partition_keys,
        radius=EARTH_RADIUS_M,
        max_gap=MAX_GAP_SECONDS,
    )
    added_cols_ddl = (
        "smoothed_latitude double, smoothed_longitude double, is_stray boolean"
    )
    smoothed = sorted_fixes.mapInArrow(
        smooth_partition, f"{sorted_fixes.schema.toDDL()}, {added_cols_ddl}"
    )
    return smoothed.filter(~col("is_margin")).select(
        "device_id",
        "event_time",
        *POSITION,
        *_SMOOTHED,
        great_circle_m(*POSITION, *_SMOOTHED).alias("shift_m"),
        "is_stray",
    )


def smooth_noisy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's true path, limiting the influence of outliers."""
    return smooth_fixes(read_table(spark, data_dir, "stored_locations"))
