"""Anonymized traffic aggregates for external release, with a minimum device count per group."""

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    try_divide,
    when,
)

from fleetwake.functions.clock import time_bucket_index, slot_start
from fleetwake.functions.columns import floor_div, is_finite, or_zero
from fleetwake.functions.geo import grid_cell
from fleetwake.functions.rules import usable_speed
from fleetwake.plans.tracks.fixes import device_fixes
from fleetwake.sources.parquet import export_parquet
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import save, resolve_work_dir

logger = logging.getLogger(__name__)

MIN_DEVICES = 5
# Per level: (period in seconds, cell width as a multiple of the previous level's).
LEVELS = {"hourly": (3_600, 1), "daily": (86_400, 1), "wide": (86_400, 10)}

_CELL = ("lat_cell", "lon_cell")
_GROUP = ("period_start", *_CELL)
_SUMS = ("n_fixes", "n_speeds", "speed_sum")


def export_anonymized_traffic(
    locations: DataFrame, path: str, min_devices: int = MIN_DEVICES
) -> DataFrame:
    """Export and return the fix count, device count and mean speed per cell and period.

    Groups with too few devices are rolled up to the next, coarser level. Those still too small at
    the last level are suppressed. The numbers of released and suppressed fixes are logged.
    """
    fixes = device_fixes(locations, speed=coalesce(usable_speed(), lit(math.inf)))
    longitude = when(col("longitude") == 180, -180.0).otherwise(col("longitude"))
    pending = fixes.select(
        col("event_time").alias("period_start"),
        grid_cell("latitude").alias("lat_cell"),
        grid_cell(longitude).alias("lon_cell"),
        "device_id",
        lit(1).alias("n_fixes"),
        is_finite("speed").cast("int").alias("n_speeds"),
        when(is_finite("speed"), col("speed")).alias("speed_sum"),
    )
    tables, aggregates = [], []
    for level, (seconds, cell_scale) in LEVELS.items():
        tables.append(
            save(
                _roll_up_by_device(pending, seconds, cell_scale),
                n_fixes=_sum_or_zero("n_fixes"),
            )
        )
        aggregates.append(
            _aggregate_traffic_metrics(tables[-1].rows, level).filter(
                col("n_devices") >= min_devices
            )
        )
        pending = _get_suppressed_rows(tables[-1].rows, min_devices)
    released = export_parquet(
        reduce(DataFrame.union, aggregates), path, made_from=locations
    )
    for table in tables:
        table.discard()
    n_released = released.agg(_sum_or_zero("n_fixes")).first()[0]
    n_suppressed = tables[0].metrics["n_fixes"] - n_released
    logger.info("released %d fixes and withheld %d", n_released, n_suppressed)
    return released


def _sum_or_zero(name: str) -> Column:
    return or_zero(F.sum(name)).alias(name)


def _roll_up_by_device(df: DataFrame, seconds: int, cell_scale: int) -> DataFrame:
    """Sum the metrics per device, period and cell at the given granularity."""
    period = slot_start(time_bucket_index("period_start", seconds), seconds).alias(
        "period_start"
    )
    cells = (floor_div(name, cell_scale).cast("int").alias(name) for name in _CELL)
    return df.groupBy(period, *cells, "device_id").agg(*map(_sum_or_zero, _SUMS))


def _aggregate_traffic_metrics(device_totals: DataFrame, level: str) -> DataFrame:
    return device_totals.groupBy(lit(level).alias("level"), *_GROUP).agg(
        _sum_or_zero("n_fixes"),
        count("*").alias("n_devices"),
        try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("mean_speed"),
    )


def _get_suppressed_rows(device_totals: DataFrame, min_devices: int) -> DataFrame:
    """Return rows of groups with too few devices. Spark applies the rank limit before shuffling."""
    window = Window.partitionBy(*_GROUP)
    ranked = device_totals.withColumn(
        "rank", row_number().over(window.orderBy("device_id"))
    )
    top_n = ranked.filter(col("rank") <= min_devices).withColumn(
        "size", F.max("rank").over(window)
    )
    return top_n.filter(col("size") < min_devices)


def release_coarsened_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export traffic to ``<work_dir>/release``, with at least five devices per aggregate."""
    path = f"{resolve_work_dir(spark, work_dir)}/release"
    return export_anonymized_traffic(
        read_table(spark, data_dir, "stored_locations"), path
    )
