"""Trip and stop detection. A trip is two or more consecutive fixes with no reporting gap."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, count_distinct, greatest, lit

from fleetwake.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    interval,
    micros_between,
)
from fleetwake.functions.geo import grid_cell
from fleetwake.functions.rules import usable_speed
from fleetwake.operators.polylines import simplify_lines
from fleetwake.operators.quantiles import (
    lower_median_position,
    rank_values,
    upper_median_position,
    values_at,
)
from fleetwake.operators.runs import find_runs
from fleetwake.operators.slices import SLICE
from fleetwake.plans.tracks.fixes import (
    MOVING_KMH,
    POSITION,
    build_device_tracks,
    is_within_max_gap,
)
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage, materialize

MIN_STOP_SECONDS = 180
# About 20 metres.
SIMPLIFY_TOLERANCE_DEGREES = 0.0002


def device_trips(stored: DataFrame, **extra_cols: Column) -> DataFrame:
    """Sessionize fixes into trips, each with its number, fix count, and first and last fix.

    ``extra_cols`` are added to the output, with values from the trip's first fix.
    """
    fixes, slices = build_device_tracks(stored, **extra_cols)
    trips = find_runs(
        fixes,
        slices,
        [*POSITION, *extra_cols],
        lambda earlier, later: is_within_max_gap(earlier.event_time, later.event_time),
    )
    # Reporting gaps separate trips, so this window holds at most 144 rows per device and day.
    trip_no = count("*").over(
        Window.partitionBy("device_id").orderBy("first.event_time")
    )
    return trips.select(
        "device_id",
        trip_no.alias("trip_no"),
        col("n_rows").alias("n_fixes"),
        col("first.event_time").alias("start_time"),
        col("last.event_time").alias("end_time"),
        *(col(f"first.{name}").alias(f"start_{name}") for name in POSITION),
        *(col(f"last.{name}").alias(f"end_{name}") for name in POSITION),
        *(f"first.{name}" for name in extra_cols),
    )


def trip_fixes(stored: DataFrame) -> DataFrame:
    """Return all trip fixes with ``trip_no`` and the start/end flags ``opens`` and ``closes``."""
    fixes, slices = build_device_tracks(stored)
    # Materialize because both steps below also read the fixes to compute cross-slice values.
    fixes = materialize(fixes)
    event_time = col("event_time")
    is_trip_start = col("opens")
    is_trip_end = col("closes")
    flagged = (
        slices.with_adjacent_orders(fixes)
        .withColumns(
            {
                "opens": ~is_within_max_gap(col("before"), event_time),
                "closes": ~is_within_max_gap(event_time, col("after")),
            }
        )
        .filter(~(is_trip_start & is_trip_end))
        .drop("before", "after")
    )
    numbered = slices.with_running_sum(flagged, is_trip_start.cast("long"))
    return numbered.withColumnRenamed("running_sum", "trip_no").drop("total", SLICE)


def origin_destination(trips: DataFrame) -> DataFrame:
    """Compute trip and device counts and exact median duration per origin-destination cell pair."""
    cells = {
        "from_lat_cell": grid_cell("start_latitude"),
        "from_lon_cell": grid_cell("start_longitude"),
        "to_lat_cell": grid_cell("end_latitude"),
        "to_lon_cell": grid_cell("end_longitude"),
    }
    route_keys = list(cells)
    duration = micros_between("start_time", "end_time").alias("micros")
    trip_durations = truncate_lineage(
        trips.withColumns(cells).select(*route_keys, "device_id", duration)
    )
    counts = trip_durations.groupBy(*route_keys).agg(
        count("*").alias("n_trips"), count_distinct("device_id").alias("n_devices")
    )
    median_bounds = (
        rank_values(trip_durations, route_keys, "micros")
        .groupBy(*route_keys)
        .agg(
            *values_at(
                "micros",
                {"lower": lower_median_position, "upper": upper_median_position},
            )
        )
    )
    median = (col("lower") + col("upper")) / (2 * MICROS_PER_SECOND)
    return counts.join(
        median_bounds.select(*route_keys, median.alias("median_seconds")), route_keys
    )


def device_stops(stored: DataFrame) -> DataFrame:
    """Return the gap-free runs of stationary fixes that last at least ``MIN_STOP_SECONDS``."""

    def is_same_stop(earlier: Column, later: Column) -> Column:
        both_stationary = greatest(earlier.speed, later.speed) < MOVING_KMH
        return both_stationary & is_within_max_gap(earlier.event_time, later.event_time)

    fixes, slices = build_device_tracks(
        stored, speed=coalesce(usable_speed(), lit(math.inf))
    )
    runs = find_runs(fixes, slices, [*POSITION, "speed"], is_same_stop)
    start = col("first.event_time")
    end = col("last.event_time")
    return runs.filter(end >= start + interval(MIN_STOP_SECONDS)).select(
        "device_id",
        start.alias("start_time"),
        end.alias("end_time"),
        col("n_rows").alias("n_fixes"),
        "first.latitude",
        "first.longitude",
    )


def simplify_trips(
    stored: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each trip's polyline to within ``tolerance``, a planar distance in degrees."""
    points = materialize(trip_fixes(stored)).withColumns(
        {
            "step": epoch_micros("event_time"),
            "x": col("longitude").cast("double"),
            "y": col("latitude").cast("double"),
        }
    )
    simplified = simplify_lines(points, ["device_id", "trip_no"], tolerance)
    return simplified.select("device_id", "trip_no", "event_time", *POSITION)


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's positions into trips at reporting gaps."""
    return device_trips(read_table(spark, data_dir, "stored_locations"))


def trip_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips between grid cells, with their median duration."""
    return origin_destination(
        device_trips(read_table(spark, data_dir, "stored_locations"))
    )


def detect_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vehicles were stationary while still reporting."""
    return device_stops(read_table(spark, data_dir, "stored_locations"))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce every trip to the points of its simplified polyline."""
    return simplify_trips(read_table(spark, data_dir, "stored_locations"))
