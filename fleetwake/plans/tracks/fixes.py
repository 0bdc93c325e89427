"""GPS fixes and legs, the shared data model for all track jobs.

A fix is a device's position at one event time. A leg connects two consecutive fixes of a device.
Reports with the same device and event time are deduplicated by keeping the smallest
(latitude, longitude).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from fleetwake.functions.clock import interval, seconds_between
from fleetwake.functions.geo import KMH_PER_METRE_PER_SECOND, great_circle_m
from fleetwake.functions.rules import has_valid_position
from fleetwake.operators.arrivals import with_event_time
from fleetwake.operators.slices import SLICE, KeySlices

POSITION = ("latitude", "longitude")
# A longer interval between two fixes counts as a reporting gap.
MAX_GAP_SECONDS = 600
# A vehicle that reports less than this speed is stationary.
MOVING_KMH = 1.0
MAX_PLAUSIBLE_KMH = 300


class Tracks(NamedTuple):
    """All fixes, and the time slices that spread high-volume devices over tasks to limit skew."""

    fixes: DataFrame
    slices: KeySlices


def device_fixes(stored: DataFrame, **extra_cols: Column) -> DataFrame:
    """Deduplicate to one row per ``device_id`` and ``event_time``, for order-independent jobs.

    ``extra_cols`` are added to the output and break ties between rows at the same position, in
    ascending order.
    """
    # Group by time first: the aggregation is sort-based, and device ids share a common prefix.
    fixes = (
        _get_position_reports(stored)
        .groupBy("event_time", "device_id")
        .agg(_min_fix(**extra_cols))
    )
    return fixes.select("device_id", "event_time", "fix.*")


def build_device_tracks(stored: DataFrame, **extra_cols: Column) -> Tracks:
    """Return the same fixes as ``device_fixes``, sliced for time-ordered processing."""
    slices = KeySlices.fit(stored, ["device_id"], "event_time", _get_position_reports)
    fixes = slices.aggregate_ties(_get_position_reports(stored), _min_fix(**extra_cols))
    return Tracks(fixes.select("device_id", SLICE, "event_time", "fix.*"), slices)


def _get_position_reports(stored: DataFrame) -> DataFrame:
    valid_reports = stored.filter(isnotnull("device_id") & has_valid_position())
    return with_event_time(valid_reports).filter(isnotnull("event_time"))


def _min_fix(**extra_cols: Column) -> Column:
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return F.min(struct(*POSITION, *aliased_cols)).alias("fix")


def is_within_max_gap(earlier: Column, later: Column) -> Column:
    """Check that ``later`` is at most ``MAX_GAP_SECONDS`` after ``earlier``; false on nulls."""
    return coalesce(later <= earlier + interval(MAX_GAP_SECONDS), lit(False))


def build_device_legs(stored: DataFrame) -> DataFrame:
    """Return each fix with the duration, distance and implied speed since the previous fix.

    ``previous``, ``seconds``, ``distance_m`` and ``implied_kmh`` are null at a device's first fix.
    """
    fixes, slices = build_device_tracks(stored)
    legs = slices.with_previous(fixes, POSITION).withColumns(
        {
            "seconds": seconds_between("previous.event_time", "event_time"),
            "distance_m": great_circle_m(
                "previous.latitude", "previous.longitude", *POSITION
            ),
        }
    )
    implied_kmh = col("distance_m") / col("seconds") * KMH_PER_METRE_PER_SECOND
    return legs.withColumn("implied_kmh", implied_kmh).drop(SLICE)
