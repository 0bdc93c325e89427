"""Device activity within geofence zones: visits, dwell times and speeding episodes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from fleetwake.functions.clock import seconds_between
from fleetwake.functions.columns import is_finite
from fleetwake.functions.rules import usable_speed
from fleetwake.operators.runs import ContinuationPredicate, find_runs
from fleetwake.operators.slices import SLICE, KeySlices
from fleetwake.operators.zones import ZoneIndex
from fleetwake.plans.tracks.fixes import (
    POSITION,
    build_device_tracks,
    is_within_max_gap,
)
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import materialize


def visits(locations: DataFrame, geofences: DataFrame) -> DataFrame:
    """Group a device's consecutive fixes in a zone into a visit, ended only by a fix outside it."""
    runs = _find_zone_runs(_join_fixes_to_zones(locations, geofences), _is_consecutive)
    entry_time, last_inside_time, exit_time = map(
        col, ("first.event_time", "last.event_time", "last.after")
    )
    return runs.select(
        "device_id",
        "zone_id",
        entry_time.alias("entry_time"),
        last_inside_time.alias("last_inside_time"),
        exit_time.alias("exit_time"),
        col("n_rows").alias("n_fixes"),
        seconds_between(entry_time, coalesce(exit_time, last_inside_time)).alias(
            "dwell_seconds"
        ),
    )


def speeding(locations: DataFrame, geofences: DataFrame) -> DataFrame:
    """Find uninterrupted runs of a device's consecutive fixes above a zone's speed limit."""

    def continues_episode(earlier: Column, later: Column) -> Column:
        return _is_consecutive(earlier, later) & is_within_max_gap(
            earlier.event_time, later.event_time
        )

    is_speeding = is_finite("speed") & (col("speed") > col("speed_limit"))
    fixes = _join_fixes_to_zones(locations, geofences).filter(is_speeding)
    return _find_zone_runs(
        fixes, continues_episode, peak=struct("speed", "speed_limit")
    ).select(
        "device_id",
        "zone_id",
        col("first.event_time").alias("start_time"),
        col("last.event_time").alias("end_time"),
        seconds_between("first.event_time", "last.event_time").alias(
            "duration_seconds"
        ),
        col("n_rows").alias("n_fixes"),
        col("peak.speed").cast("float").alias("top_speed"),
        "peak.speed_limit",
    )


def _join_fixes_to_zones(locations: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return one row per fix and containing zone, with the device's next fix time in ``after``."""
    fixes, slices = build_device_tracks(
        locations, speed=coalesce(usable_speed(), lit(math.inf))
    )
    zones = ZoneIndex.build(geofences.select("zone_id", "speed_limit", "ring"))
    return zones.locate(slices.with_adjacent_orders(fixes)).drop(
        SLICE, "before", *POSITION
    )


def _is_consecutive(earlier: Column, later: Column) -> Column:
    return earlier.after == later.event_time


def _find_zone_runs(
    fixes: DataFrame, continues: ContinuationPredicate, peak: Column | None = None
) -> DataFrame:
    fixes = materialize(fixes)
    slices = KeySlices.fit(fixes, ["device_id", "zone_id"], "event_time")
    return find_runs(fixes, slices, ["after"], continues, min_rows=1, peak=peak)


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device visit to a geofence zone, with its entry, exit and dwell time."""
    locations = read_table(spark, data_dir, "stored_locations")
    return visits(locations, read_table(spark, data_dir, "geofences"))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive fixes above a zone's speed limit into episodes, with their top speed."""
    locations = read_table(spark, data_dir, "stored_locations")
    return speeding(locations, read_table(spark, data_dir, "geofences"))
