"""Gaps-and-islands detection for runs of consecutive rows of any length, such as trips or stops."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from fleetwake.operators.slices import SLICE, KeySlices

ContinuationPredicate = Callable[[Column, Column], Column]


def find_runs(
    df: DataFrame,
    slices: KeySlices,
    columns: Sequence[str],
    is_same_run: ContinuationPredicate,
    min_rows: int = 2,
    peak: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` rows.

    Each row has the keys, ``first``, ``last`` and ``n_rows``. ``first`` and ``last`` are structs
    of the order column and ``columns``. Given two such structs for adjacent rows, ``is_same_run``
    returns whether they belong to the same run. The order column must be unique within a key.
    ``peak`` is aggregated to its maximum in each run.
    """

    def is_boundary(earlier: Column, later: Column) -> Column:
        return ~coalesce(is_same_run(earlier, later), lit(False))

    has_min_rows = col("n_rows") >= min_rows
    partial_runs = _find_partial_runs(df, slices, columns, is_boundary, peak).filter(
        has_min_rows | col("is_outer")
    )
    return _merge_partial_runs(partial_runs, slices, is_boundary).filter(has_min_rows)


def _find_partial_runs(
    df: DataFrame,
    slices: KeySlices,
    columns: Sequence[str],
    is_boundary: ContinuationPredicate,
    peak: Column | None,
) -> DataFrame:
    """Find the runs within each slice, flagging those that touch a slice boundary."""
    point = col("point")
    prev_point = col("before")
    next_point = col("after")
    labelled = slices.label(df).withColumn("point", struct(slices.order, *columns))
    neighbours = labelled.withColumns(
        {
            "before": lag(point).over(slices.window),
            "after": lead(point).over(slices.window),
            "position": row_number().over(slices.window),
        }
    )
    flagged = neighbours.withColumns(
        {
            "opens": is_boundary(prev_point, point),
            "closes": is_boundary(point, next_point),
        }
    )
    running_peak = lit(0)
    if peak is not None:
        # The structs compare by run start first, so their running max holds the current run's peak.
        start_position = F.max(when(col("opens"), col("position"))).over(slices.window)
        flagged = flagged.withColumn("opened", start_position)
        running_peak = F.max(struct("opened", peak.alias("peak"))).over(slices.window)[
            "peak"
        ]
    endpoints = flagged.withColumn("peak", running_peak).filter(
        col("opens") | col("closes")
    )

    # With only endpoints left, a run starts either at its own last row or at the preceding row.
    current = struct(point, "position", prev_point.isNull().alias("opens_slice"))
    start = when(col("opens"), current).otherwise(lag(current).over(slices.window))
    return (
        endpoints.withColumn("start", start)
        .filter("closes")
        .select(
            *slices.keys,
            SLICE,
            col("start.point").alias("first"),
            point.alias("last"),
            (col("position") - col("start.position") + 1).alias("n_rows"),
            "peak",
            "start.opens_slice",
            (col("start.opens_slice") | next_point.isNull()).alias("is_outer"),
        )
    )


def _merge_partial_runs(
    partial_runs: DataFrame, slices: KeySlices, is_boundary: ContinuationPredicate
) -> DataFrame:
    """Merge partial runs across slices. Only the first and last run of each slice can merge."""
    window = Window.partitionBy(*slices.keys, "lane").orderBy(
        col("first")[slices.order]
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = ~col("opens_slice") | is_boundary(col("before"), col("first"))
    return (
        partial_runs.withColumn("lane", when(col("is_outer"), -1).otherwise(col(SLICE)))
        .withColumn("before", lag("last").over(window))
        .withColumn("run", count_if(is_run_start).over(running_window))
        .groupBy(*slices.keys, "lane", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_rows").alias("n_rows"),
            F.max("peak").alias("peak"),
        )
        .drop("lane", "run")
    )
