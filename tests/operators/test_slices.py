"""Test that sliced operations match an unsliced per-key computation and mitigate key skew."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, when

from fleetwake.operators.quantiles import percentile_position, rank_values, values_at
from fleetwake.operators.runs import find_runs
from fleetwake.operators.slices import SLICE, KeySlices
from tests.support.compare import assert_same_rows

_RNG = random.Random(3)
VALUES_BY_KEY = {
    key: [_RNG.choice([1, 1, 1, 1, 2, 7]) for _ in range(n)]
    for key, n in (("hot", 400), (None, 90), ("small", 3), ("single", 1))
} | {"constant": [5] * 100}


@pytest.fixture
def rows(spark, large_scale_paths):
    data = [
        (key, step, v)
        for key, values in VALUES_BY_KEY.items()
        for step, v in enumerate(values)
    ]
    return spark.createDataFrame(data, "key string, step int, value int")


@pytest.fixture
def slices(rows):
    key_slices = KeySlices.fit(rows, ["key"], "step")
    assert key_slices.max_cuts > 10
    return key_slices


def compute_expected_rows(reference_fn):
    return [
        (key, step, *reference_fn(values, step))
        for key, values in VALUES_BY_KEY.items()
        for step in range(len(values))
    ]


def test_with_previous_matches_lag(rows, slices):
    actual_df = slices.with_previous(rows, ["value"]).select(
        "key", "step", "previous.value"
    )
    assert_same_rows(
        actual_df,
        compute_expected_rows(lambda values, i: [values[i - 1] if i else None]),
    )


def test_with_adjacent_orders_matches_lag_and_lead(rows, slices):
    expected = compute_expected_rows(
        lambda v, i: [i - 1 if i else None, i + 1 if i + 1 < len(v) else None]
    )
    assert_same_rows(slices.with_adjacent_orders(rows).drop("value"), expected)


def test_with_earlier_max_returns_max_of_preceding_rows(rows, slices):
    actual_df = slices.with_earlier_max(rows, "largest", "value").drop("value")
    assert_same_rows(
        actual_df,
        compute_expected_rows(lambda values, i: [max(values[:i], default=None)]),
    )


def test_with_running_sum_returns_cumulative_sum_and_total(rows, slices):
    actual_df = slices.with_running_sum(rows, "value").drop("value")
    assert_same_rows(
        actual_df,
        compute_expected_rows(lambda values, i: [sum(values[: i + 1]), sum(values)]),
    )


@pytest.mark.parametrize("n_rows", [2, 25])
def test_margins_can_span_multiple_slices(rows, slices, n_rows):
    non_margin_step = when(~col("is_margin"), col("step"))
    grouped_by_slice = slices.label_with_margin(rows, n_rows).groupBy("key", SLICE)
    summary_df = grouped_by_slice.agg(
        collect_list("step"), F.min(non_margin_step), F.max(non_margin_step)
    )
    for key, _, steps, first, last in summary_df.collect():
        expected_steps = range(
            max(0, first - n_rows), min(len(VALUES_BY_KEY[key]), last + n_rows + 1)
        )
        assert sorted(steps) == list(expected_steps)


def test_find_runs_groups_consecutive_equal_values(rows, slices):
    expected = []
    for key, values in VALUES_BY_KEY.items():
        runs = (
            list(run)
            for _, run in itertools.groupby(range(len(values)), values.__getitem__)
        )
        expected += [(key, run[0], run[-1], len(run)) for run in runs if len(run) > 1]
    actual_df = find_runs(
        rows,
        slices,
        ["value"],
        lambda previous, current: previous.value == current.value,
    )
    assert_same_rows(
        actual_df.select("key", "first.step", "last.step", "n_rows"), expected
    )


@pytest.mark.parametrize("column", ["value", "step"])
def test_percentiles_of_tied_and_distinct_values(rows, column):
    percentiles = (1, 50, 95, 100)
    agg_exprs = values_at(
        column, {f"p{p}": percentile_position(p) for p in percentiles}
    )
    expected = []
    for key, values in VALUES_BY_KEY.items():
        sorted_values = sorted(values) if column == "value" else range(len(values))
        expected.append(
            (
                key,
                *(
                    sorted_values[math.ceil(p * len(values) / 100) - 1]
                    for p in percentiles
                ),
            )
        )
    assert_same_rows(
        rank_values(rows, ["key"], column).groupBy("key").agg(*agg_exprs), expected
    )


@pytest.mark.parametrize(
    ("hot_step", "has_piles"), [("id", False), ("7", True), ("NULL", True)]
)
def test_skewed_key_is_split_or_pre_aggregated(spark, hot_step, has_piles):
    skewed_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        f"if(id % 3 = 0, {hot_step}, id * 1000000) AS step",
    )
    slices = KeySlices.fit(skewed_df, ["key"], "step")
    slice_sizes_df = (
        slices.aggregate_ties(skewed_df, count("*").alias("n"))
        .groupBy("key", SLICE)
        .count()
    )
    assert slices.has_piles == has_piles
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 600_000 / 25
