"""Test properties of the track jobs that SQL reference queries cannot express."""

import itertools
import math
import random
import statistics

import pytest

from fleetwake.operators.slices import MIN_SLICE_ROWS_SETTING
from fleetwake.plans.tracks.fixes import build_device_legs
from fleetwake.plans.tracks.smoothing import smooth_noisy_tracks, smooth_fixes
from fleetwake.plans.tracks.trips import simplify_tracks
from fleetwake.sources.tables import read_table
from fleetwake.sqltext import load_sql
from tests.support.compare import (
    to_tuples,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.support.geometry import douglas_peucker_indexes, great_circle_distance_metres
from tests.support.session import get_physical_plan, session_settings
from tests.support.tables import at, create_df, make_stored_row

METRES_PER_DEGREE = 111_195


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_simplify_tracks_matches_reference_douglas_peucker(
    spark, request, large_scale_paths, tables
):
    data_dir = request.getfixturevalue(tables)
    fixes = sorted(to_tuples(run_sql(load_sql("trip_fixes"), data_dir)))
    expected = []
    for _, group in itertools.groupby(fixes, lambda fix: fix[:2]):
        trip = list(group)
        expected += [
            trip[i]
            for i in douglas_peucker_indexes([(fix[4], fix[3]) for fix in trip], 0.0002)
        ]
    assert_same_rows(simplify_tracks(spark, data_dir), expected)


def test_device_legs_use_one_shuffle_of_four_columns_without_skew(spark, sample_dir):
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "1000000"}):
        plan = get_physical_plan(
            build_device_legs(read_table(spark, sample_dir, "stored_locations"))
        )
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert (
        "struct<timestamp:string,latitude:float,longitude:float,device_id:string>"
        in plan
    )


def generate_circular_track():
    """Return noisy rows, true positions, and outlier timestamps for laps crossing the antimeridian."""
    rng = random.Random(4)
    rows = []
    true_positions = {}
    outlier_times = set()

    def to_lat_lon(north, east):
        return north / METRES_PER_DEGREE, east / METRES_PER_DEGREE % 360 - 180

    for seconds in range(0, 3000, 5):
        angle = seconds * 10 / 500
        north, east = 500 * math.cos(angle), 500 * math.sin(angle)
        true_positions[at(seconds)] = to_lat_lon(north, east)
        latitude, longitude = to_lat_lon(
            north + rng.gauss(0, 8), east + rng.gauss(0, 8)
        )
        if seconds % 250 in (100, 105):
            latitude, longitude = rng.choice(
                [(0.0, 0.0), to_lat_lon(north + 2000, east)]
            )
            outlier_times.add(at(seconds))
        fields = {
            "latitude": latitude,
            "longitude": longitude,
            "speed": rng.choice([36 + rng.gauss(0, 2)] * 20 + [None, math.nan]),
            "direction": (math.degrees(angle) + 90 + rng.gauss(0, 3)) % 360,
        }
        rows.append(make_stored_row(seconds, **fields))
    return rows, true_positions, outlier_times


def test_smoothing_flags_outliers_and_reduces_position_error(spark):
    rows, true_positions, outlier_times = generate_circular_track()
    fixes = smooth_fixes(create_df(spark, "stored_locations", rows)).collect()
    assert {fix.event_time for fix in fixes if fix.is_stray} == outlier_times
    raw_errors = [
        great_circle_distance_metres(true_positions[fix.event_time], fix[2:4])
        for fix in fixes
        if not fix.is_stray
    ]
    smoothed_errors = [
        great_circle_distance_metres(true_positions[fix.event_time], fix[4:6])
        for fix in fixes
    ]
    assert statistics.mean(smoothed_errors) < 0.6 * statistics.mean(raw_errors)
    assert max(smoothed_errors) < 100


def test_smoothing_preserves_all_fixes_and_is_independent_of_slice_and_batch_size(
    spark, awkward_dir
):
    smoothed_df = smooth_noisy_tracks(spark, awkward_dir)
    valid_df = smoothed_df.filter(
        "abs(smoothed_latitude) <= 90 AND abs(smoothed_longitude) <= 180"
    )
    sql = f"SELECT * EXCLUDE (usable_speed) FROM ({load_sql('device_fixes')})"
    assert_matches_sql(valid_df.select(smoothed_df.columns[:4]), sql, awkward_dir)
    expected = to_tuples(smoothed_df.toArrow())
    small_batch_conf = {
        MIN_SLICE_ROWS_SETTING: "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with session_settings(spark, small_batch_conf):
        assert_same_rows(smooth_noisy_tracks(spark, awkward_dir), expected)
