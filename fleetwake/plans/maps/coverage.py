"""Fleet coverage of geofence zones: the nearest vehicles to each zone, per hour."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwake.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    interval,
    slot_start,
)
from fleetwake.functions.columns import floor_div
from fleetwake.functions.geo import great_circle_m, unit_vector
from fleetwake.kernels.nearest import shortlist_batches
from fleetwake.operators.zones import has_valid_ring
from fleetwake.plans.tracks.fixes import MAX_GAP_SECONDS, POSITION, device_fixes
from fleetwake.sources.parquet import empty_dataframe
from fleetwake.sources.tables import read_table

N_NEAREST = 3
# Number of zone centres sent to the tasks per batch.
ZONES_PER_BATCH = 512

_HOUR_SECONDS = 3600
_CENTRE = ("centre_latitude", "centre_longitude")


def active_positions(locations: DataFrame) -> DataFrame:
    """Return each device's latest fix in the ten minutes up to each hour boundary (``slot``)."""
    slot = -floor_div(-epoch_micros("event_time"), _HOUR_SECONDS * MICROS_PER_SECOND)
    is_fresh = slot_start(slot, _HOUR_SECONDS) <= col("event_time") + interval(
        MAX_GAP_SECONDS
    )
    return (
        device_fixes(locations)
        .where(is_fresh)
        .groupBy(slot.alias("slot"), "device_id")
        .agg(
            F.max(struct(col("event_time").alias("fix_time"), *POSITION)).alias(
                "latest"
            )
        )
        .select("slot", "device_id", "latest.*")
    )


def nearest_vehicles(
    locations: DataFrame,
    geofences: DataFrame,
    k: int = N_NEAREST,
    block_zones: int = ZONES_PER_BATCH,
) -> DataFrame:
    """Find the ``k`` active devices nearest to each zone centre per hour, with no distance limit.

    Each task preselects its own candidates, so only a few rows per task, zone and hour are ranked.
    """
    positions = active_positions(locations).withColumns(unit_vector(*POSITION))
    positions = positions.sortWithinPartitions("slot")
    midpoints = (
        _bbox_midpoint(axis).alias(name) for axis, name in zip(POSITION, _CENTRE)
    )
    centres = geofences.where(has_valid_ring()).select("zone_id", *midpoints)
    schema = StructType([*centres.schema, *positions.drop("x", "y", "z").schema])
    candidates = (
        positions.mapInArrow(partial(shortlist_batches, targets=batch, k=k), schema)
        for batch in _iter_record_batches(
            centres.withColumns(unit_vector(*_CENTRE)), block_zones
        )
    )
    distance_window = Window.partitionBy("zone_id", "slot").orderBy(
        "distance_m", "device_id"
    )
    return (
        reduce(
            DataFrame.union, candidates, empty_dataframe(locations.sparkSession, schema)
        )
        .withColumn("distance_m", great_circle_m(*_CENTRE, *POSITION))
        .withColumn("rank", row_number().over(distance_window))
        .where(col("rank") <= k)
        .withColumn("as_of", slot_start("slot", _HOUR_SECONDS))
        .select("zone_id", "as_of", "rank", "device_id", "fix_time", "distance_m")
    )


def _bbox_midpoint(axis: str) -> Column:
    return array_min(f"ring.{axis}") / 2 + array_max(f"ring.{axis}") / 2


def _iter_record_batches(df: DataFrame, batch_size: int) -> Iterator[pa.RecordBatch]:
    records = (row.asDict() for row in df.toLocalIterator())
    while batch := list(islice(records, batch_size)):
        yield pa.RecordBatch.from_pylist(batch, to_arrow_schema(df.schema))


def nearest_vehicles_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three active vehicles nearest to each geofence zone at each hour boundary."""
    locations = read_table(spark, data_dir, "stored_locations")
    return nearest_vehicles(locations, read_table(spark, data_dir, "geofences"))
