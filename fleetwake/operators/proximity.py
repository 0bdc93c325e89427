"""Spatiotemporal proximity join of location fixes, implemented as an equi-join on grid cells.

The globe is divided into latitude bands, each band into as many columns as fit its circumference,
and time into slots. Cells therefore keep their size up to the poles, and columns wrap at the
antimeridian. Each fix is indexed in one cell and probes the three or four within its search range.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetwake.functions.clock import MICROS_PER_SECOND, epoch_micros
from fleetwake.functions.columns import floor_div
from fleetwake.functions.geo import EARTH_RADIUS_M, great_circle_m
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.slices import SLICES_PER_TASK
from fleetwake.session import parallelism
from fleetwake.sources.workspace import materialize

# Maximum number of one device's fixes collected into a single row.
MAX_CHUNK_ROWS = 50_000
# Target number of candidate pairs per salt value in a skewed cell, enough to justify a task.
PAIRS_PER_SALT = 1_000_000

_CELL = ["slot", "band", "column"]
# Cell size in multiples of the search distance and time. Smaller cells mean more copies of each
# fix to shuffle, and larger ones mean more candidate pairs to filter out.
_CELL_WIDTH = 4
_CELL_DURATION = 2
# Pads the search radius so that floating-point error cannot cause a cell to be missed.
_SAFETY_FACTOR = 1.0001
_SAMPLE_FRACTION = 0.05


def find_contacts(
    fixes: DataFrame,
    max_metres: float,
    max_seconds: int,
    bundle_rows: int = MAX_CHUNK_ROWS,
    lane_pairs: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Return the unique pairs of fixes from different devices within the distance and time limits.

    ``fixes`` has at most one row per ``device_id`` and ``event_time``. The result identifies the
    earlier fix by ``device_id`` and ``micros``, and the later by ``other_device_id`` and
    ``other_micros``.

    A device's fixes in one cell are collected into chunks of up to ``bundle_rows``, one row each.
    The join then rejects a same-device chunk in one comparison, which avoids quadratic cost for
    high-frequency devices. Skewed cells with many devices are salted, targeting ``lane_pairs``
    pairs per salt value (the ``lane`` column), each of which gets a share of the probing fixes.
    """
    radius_deg = math.degrees(max_metres / EARTH_RADIUS_M) * _SAFETY_FACTOR
    max_micros = max_seconds * MICROS_PER_SECOND
    points = materialize(
        fixes.select(
            "device_id",
            epoch_micros("event_time").alias("micros"),
            col("latitude").cast("double"),
            col("longitude").cast("double"),
        )
    )
    indexed_points = _assign_grid_cells(points, radius_deg, max_micros)
    skewed_cells = broadcast_if_small(_find_skewed_cells(indexed_points, lane_pairs))
    n_salts = coalesce("n_lanes", lit(1))
    chunks = (
        _chunk_fixes(indexed_points, bundle_rows)
        .join(skewed_cells, _CELL, "left")
        .withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
        .drop("n_lanes")
    )
    candidates = (
        _explode_probe_cells(points, radius_deg, max_micros)
        .join(skewed_cells, _CELL, "left")
        .withColumn("lane", pmod(xxhash64("device_id", "micros"), n_salts))
        .join(chunks.hint("merge"), [*_CELL, "lane"])
        .filter(col("device_id") != col("other_device_id"))
        .select(*points.columns, "other_device_id", inline("bundle"))
    )
    time_diff = col("other_micros") - col("micros")
    is_first = (time_diff > 0) | (
        (time_diff == 0) & (col("device_id") < col("other_device_id"))
    )
    is_near = (F.abs(col("other_latitude") - col("latitude")) <= radius_deg) & (
        great_circle_m("latitude", "longitude", "other_latitude", "other_longitude")
        <= max_metres
    )
    contacts = candidates.filter(is_first & (time_diff <= max_micros) & is_near)
    return contacts.select("device_id", "micros", "other_device_id", "other_micros")


def _slot(micros: Column, max_micros: int) -> Column:
    return floor_div(micros, _CELL_DURATION * max_micros)


def _latitude_band(latitude: Column, radius_deg: float) -> Column:
    return floor(latitude / (_CELL_WIDTH * radius_deg))


def _n_columns(radius_deg: float) -> Column:
    """Return the number of roughly square grid cells that fit in the row's latitude ``band``."""
    cell_size_deg = _CELL_WIDTH * radius_deg
    poleward_latitude = (F.abs(col("band") + 0.5) + 1) * cell_size_deg
    circumference_deg = 360 * cos(radians(least(poleward_latitude, lit(90.0))))
    return greatest(floor(circumference_deg / cell_size_deg), lit(1))


def _column(longitude: Column) -> Column:
    return floor((longitude + 180) / 360 * col("n_columns"))


def _assign_grid_cells(
    points: DataFrame, radius_deg: float, max_micros: int
) -> DataFrame:
    return (
        points.withColumn("slot", _slot(col("micros"), max_micros))
        .withColumn("band", _latitude_band(col("latitude"), radius_deg))
        .withColumn("n_columns", _n_columns(radius_deg))
        .withColumn("column", pmod(_column(col("longitude")), "n_columns"))
    )


def _find_skewed_cells(indexed_points: DataFrame, lane_pairs: int) -> DataFrame:
    """Estimate from a sample which cells need salting, with their salt count as ``n_lanes``."""
    n_fixes = col("count") / _SAMPLE_FRACTION
    n_pairs = F.sum(n_fixes) ** 2 - F.sum(n_fixes**2)
    max_salts = SLICES_PER_TASK * parallelism(indexed_points.sparkSession)
    return (
        indexed_points.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*_CELL, "device_id")
        .count()
        .groupBy(*_CELL)
        .agg(ceil(least(n_pairs / lane_pairs, lit(max_salts))).alias("n_lanes"))
        .filter(col("n_lanes") > 1)
    )


def _chunk_fixes(indexed_points: DataFrame, bundle_rows: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy(*_CELL, "device_id").orderBy("micros")
    )
    fix = struct(
        *(
            col(name).alias(f"other_{name}")
            for name in ("micros", "latitude", "longitude")
        )
    )
    return (
        indexed_points.withColumn("part", floor_div(position, bundle_rows))
        .groupBy(*_CELL, "device_id", "part")
        .agg(collect_list(fix).alias("bundle"))
        .select(*_CELL, col("device_id").alias("other_device_id"), "bundle")
    )


def _explode_probe_cells(
    points: DataFrame, radius_deg: float, max_micros: int
) -> DataFrame:
    """Emit each point once per cell that could hold a nearby fix at the same or a later time."""
    micros = col("micros")
    latitude = col("latitude")
    longitude = col("longitude")
    # The search radius in degrees of longitude. Near a pole it covers all longitudes.
    longitude_radius = when(
        F.abs(latitude) + radius_deg * _SAFETY_FACTOR < 90,
        degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians(latitude)))),
    ).otherwise(180.0)
    slots = sequence(_slot(micros, max_micros), _slot(micros + max_micros, max_micros))
    bands = sequence(
        _latitude_band(latitude - radius_deg, radius_deg),
        _latitude_band(latitude + radius_deg, radius_deg),
    )
    west = _column(longitude - col("sideways"))
    east = least(_column(longitude + col("sideways")), west + col("n_columns") - 1)
    return (
        points.withColumn("sideways", longitude_radius)
        .withColumn("band", explode(bands))
        .withColumn("n_columns", _n_columns(radius_deg))
        .withColumn("column", explode(sequence(west, east)))
        .withColumn("column", pmod("column", "n_columns"))
        .select(*points.columns, "band", "column", explode(slots).alias("slot"))
    )
