"""Exact order statistics per group, without holding a group's values in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from fleetwake.functions.columns import floor_div
from fleetwake.operators.slices import KeySlices

Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return a function computing the rank ``ceil(percent / 100 * n)`` in integer arithmetic."""
    return lambda n: floor_div(n * percent + 99, 100)


lower_median_position = percentile_position(50)


def upper_median_position(n: Column) -> Column:
    """Return the rank of the median, taking the upper median when ``n`` is even."""
    return floor_div(n, 2) + 1


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's values with the cumulative and total counts that ``values_at`` needs.

    Nulls are not ranked. Each output row represents ``n_rows`` input rows, because very frequent
    values are pre-aggregated before the shuffle.
    """
    slices = KeySlices.fit(df, keys, value_col)
    if slices.has_piles:
        value_counts = slices.aggregate_ties(df, count("*").alias("n_rows"))
    else:
        value_counts = df.select(*keys, value_col, lit(1).alias("n_rows"))
    weight = when(isnotnull(value_col), col("n_rows")).otherwise(0)
    return slices.with_running_sum(value_counts, weight)


def values_at(value_col: str, positions: Mapping[str, Position]) -> list[Column]:
    """Build aggregates over ``rank_values`` output that select values by ascending 1-based rank."""
    return [
        F.min(when(col("running_sum") >= position(col("total")), col(value_col))).alias(
            name
        )
        for name, position in positions.items()
    ]
