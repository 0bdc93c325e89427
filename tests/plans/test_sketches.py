"""Test that sketch estimates match exact results within their error bounds."""

import math
from pathlib import Path

import pytest

from fleetwake.plans.store import sketches
from fleetwake.sources.tables import read_table
from fleetwake.sqltext import load_sql
from fleetwake.streaming.aggregates import approx_heavy_devices
from tests.support.compare import to_tuples, assert_same_rows, run_sql
from tests.support.tables import create_df, make_stored_row


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("large_scale_paths")
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return to_tuples(run_sql(sql, data_dir))


def test_active_device_estimates_are_within_relative_error(spark, data_dir):
    sql = load_sql("exact_active_devices")
    actual_rows = sorted(sketches.approx_active_devices(spark, data_dir).collect())
    for actual, expected in zip(
        actual_rows, query_exact_rows(sql, data_dir), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_active_device_estimates_ignore_null_ids_and_count_empty_ids(spark):
    device_by_day = {0: None, 1: "", 8: None}
    rows = [
        make_stored_row(day * 86_400, device_id=device_id)
        for day, device_id in device_by_day.items()
    ]
    daily_sketches_df = sketches.build_daily_device_sketches(
        create_df(spark, "stored_locations", rows)
    )
    estimates_df = sketches.estimate_active_devices(daily_sketches_df).drop(
        "written_date", "n_rows"
    )
    assert_same_rows(estimates_df, [(0, 0, 0), (1, 1, 1), (0, 0, 1)])


def test_speed_quantiles_are_within_rank_error(spark, data_dir):
    speeds_by_group = {
        row[:2]: row[2] for row in query_exact_rows(load_sql("moving_speeds"), data_dir)
    }
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_speed_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == speeds_by_group.keys()
    for group, (n, *estimates) in actual.items():
        speeds = speeds_by_group[group]
        assert n == len(speeds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert (
                speeds[max(min_rank, 1) - 1] <= estimate <= speeds[min(max_rank, n) - 1]
            )


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    expected = query_exact_rows(load_sql("exactly_screened_messages"), data_dir)
    actual = to_tuples(
        sketches.approx_already_stored(spark, data_dir, str(tmp_path)).toArrow()
    )
    assert sorted(row[:3] for row in actual) == sorted(row[:3] for row in expected)
    is_stored = dict(row[2:] for row in expected)
    predictions = {row[2:] for row in actual}
    assert len(predictions) == len(is_stored)
    assert all(
        maybe_stored for event_id, maybe_stored in predictions if is_stored[event_id]
    )
    false_positive_flags = [
        maybe_stored
        for event_id, maybe_stored in predictions
        if not is_stored[event_id]
    ]
    assert sum(false_positive_flags) <= max(3, 0.002 * len(false_positive_flags))
    filter_bytes = sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*.parquet")
    )
    n_ids = (
        read_table(spark, data_dir, "stored_locations").select("id").distinct().count()
    )
    assert filter_bytes < 4 * n_ids + 5_000


def test_heavy_hitters_are_detected_within_error_bound(spark, data_dir):
    exact_counts = dict(query_exact_rows(load_sql("device_message_counts"), data_dir))
    total = sum(exact_counts.values())
    heavy_hitters = approx_heavy_devices(spark, data_dir).collect()
    assert {
        device_id for device_id, n in exact_counts.items() if n > 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for device_id, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert (
            abs(estimate - exact_counts[device_id])
            <= 0.0025 * total
            <= exact_counts[device_id]
        )
