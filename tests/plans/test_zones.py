"""Tests for zone visits, speeding, coverage and anonymized exports, using hand-computed results."""

import logging
import math
from datetime import datetime

import pytest

from fleetwake.plans.maps.coverage import nearest_vehicles
from fleetwake.plans.maps.release import export_anonymized_traffic
from fleetwake.plans.maps.visits import speeding, visits
from tests.support.compare import assert_same_rows
from tests.support.tables import at, create_df, make_stored_row, zone

INNER, OUTER_ONLY, OUTSIDE = 10.0, 14.0, 50.0


@pytest.fixture
def zones(spark):
    outer = zone(1, [(0, 19), (0, 21), (15, 21), (15, 19)], speed_limit=50.0)
    inner = zone(2, [(9, 19), (9, 21), (11, 21), (11, 19)], speed_limit=30.0)
    return create_df(
        spark, "geofences", [outer, inner, zone(3, [(0, 0), (1, 1), (0, 0)])]
    )


def track(spark, *fixes):
    rows = [
        make_stored_row(seconds, latitude=lat, speed=speed)
        for seconds, lat, speed in fixes
    ]
    return create_df(spark, "stored_locations", rows + rows[:1])


def test_visit_ends_only_on_fix_outside_zone(spark, zones):
    latitudes = {
        0: INNER,
        90_000: INNER,
        90_010: OUTER_ONLY,
        90_020: OUTSIDE,
        90_030: OUTER_ONLY,
    }
    locations_df = track(
        spark, *((seconds, lat, None) for seconds, lat in latitudes.items())
    )
    expected = [
        (2, at(0), at(90_000), at(90_010), 2, 90_010.0),
        (1, at(0), at(90_010), at(90_020), 3, 90_020.0),
        (1, at(90_030), at(90_030), None, 1, 0.0),
    ]
    assert_same_rows(visits(locations_df, zones).drop("device_id"), expected)


def test_speeding_episode_ends_on_slow_fix_missing_speed_or_time_gap(spark, zones):
    speeds = {
        0: 40.0,
        10: 70.0,
        20: 50.0,
        30: 30.0,
        40: 31.0,
        50: math.inf,
        60: 32.0,
        661: 33.0,
    }
    locations_df = track(
        spark, *((seconds, INNER, speed) for seconds, speed in speeds.items())
    )
    expected = [
        (2, at(0), at(20), 20.0, 3, 70.0, 30.0),
        (1, at(10), at(10), 0.0, 1, 70.0, 50.0),
        *(
            (2, at(start), at(start), 0.0, 1, speeds[start], 30.0)
            for start in (40, 60, 661)
        ),
    ]
    assert_same_rows(speeding(locations_df, zones).drop("device_id"), expected)


@pytest.mark.usefixtures("large_scale_paths")
def test_speeding_episode_spans_slices_of_high_volume_device(spark, zones):
    fixes_df = track(
        spark, *((n, OUTER_ONLY, 99.0 if n == 400 else 60.0) for n in range(1000))
    )
    episodes_df = speeding(fixes_df, zones).select(
        "start_time", "end_time", "n_fixes", "top_speed"
    )
    assert_same_rows(episodes_df, [(at(0), at(999), 1000, 99.0)])


def test_nearest_vehicles_are_ranked_by_latest_non_stale_fix(spark, zones):
    fixes = [
        ("b", -600, 10.0),
        ("a", 0, 10.0),
        ("stale", -601, 10.0),
        ("early", 1, 10.0),
    ]
    fixes += [("moved", -20, 10.0), ("moved", -10, 80.0), ("far", -5, 60.0)]
    rows = [
        make_stored_row(seconds, device_id=name, latitude=lat)
        for name, seconds, lat in fixes
    ]
    nearest_df = nearest_vehicles(
        create_df(spark, "stored_locations", rows), zones, block_zones=1
    )
    ranking = list(enumerate(["a", "b", "far"], 1))
    expected = [(zone_id, at(0), *rank) for zone_id in (1, 2) for rank in ranking]
    assert_same_rows(
        nearest_df.select("zone_id", "as_of", "rank", "device_id"), expected
    )


def test_anonymized_export_generalizes_then_suppresses_sparse_fixes(
    spark, tmp_path, caplog
):
    def make_five_fixes(time_step, lat, lat_step):
        return [
            make_stored_row(
                n * time_step, device_id=f"{lat}-{n}", latitude=lat + n * lat_step
            )
            for n in range(5)
        ]

    rows = (
        make_five_fixes(1, 1.005, 0)
        + make_five_fixes(3600, 2.005, 0)
        + make_five_fixes(1, -3.095, 0.01)
        + make_five_fixes(1, 4.0, 1)
    )
    with caplog.at_level(logging.INFO, "fleetwake"):
        exported_df = export_anonymized_traffic(
            create_df(spark, "stored_locations", rows), f"{tmp_path}/release"
        )
    midnight = datetime(2025, 3, 9)
    groups = [("hourly", at(0), 100, 2000), ("daily", midnight, 200, 2000)]
    groups.append(("wide", midnight, -31, 200))
    assert_same_rows(exported_df, [(*group, 5, 5, 30.0) for group in groups])
    assert "released 15 fixes and withheld 5" in caplog.text
