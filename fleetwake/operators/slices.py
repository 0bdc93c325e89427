"""Window operations for skewed data, where one key may hold a large share of all rows.

A window partitioned by device sends all rows of a high-volume device to one task. ``KeySlices``
range-partitions such hot keys into slices of roughly equal size, evaluates the window per slice,
and carries one summary row across each boundary. The boundaries come from a sample, so they adapt
to bursts in the data. They affect only load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fleetwake.functions.columns import (
    ColumnOrName,
    as_column,
    pushdown_barrier,
    or_zero,
)
from fleetwake.operators.keys import join_null_safe
from fleetwake.session import parallelism

SLICE = "_slice"

SLICES_PER_TASK = 8
# Session config key for the minimum target number of rows per slice, and its default.
MIN_SLICE_ROWS_SETTING = "spark.fleetwake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000

_SAMPLED_ROWS_PER_SLICE = 32

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is (the identity transform)."""
    return rows


def with_bucket_index(
    rows: DataFrame,
    output_col: str,
    value: ColumnOrName,
    bounds_col: str,
    max_bounds: int,
) -> DataFrame:
    """Add the count of items in the sorted array ``bounds_col`` that are <= ``value``; 0 for nulls.

    This is a binary search with one projection per step, so it stays in whole-stage codegen. Do
    not filter on the result: the optimizer would inline all steps into the filter.
    """
    rows = rows.withColumn(output_col, lit(0))
    index = col(output_col)
    for bit in reversed(range(max_bounds.bit_length())):
        probe_index = index + 2**bit
        should_advance = try_element_at(bounds_col, probe_index) <= as_column(value)
        rows = rows.withColumn(
            output_col, when(should_advance, probe_index).otherwise(index)
        )
    return rows


@dataclass(frozen=True)
class KeySlices:
    """Range boundaries (``cuts``) that split skewed values of ``keys`` on the column ``order``.

    There are at most about ``SLICES_PER_TASK`` boundaries per shuffle partition, regardless of
    data size. This keeps the boundaries and per-slice summaries small, so both are broadcast.

    Rows that tie on keys and order cannot be split. ``has_piles`` indicates whether any group of
    ties is larger than a slice, and so must be pre-aggregated before it is shuffled.
    """

    keys: tuple[str, ...]
    order: str
    cuts: DataFrame
    cut_key_hashes: tuple[int, ...]
    max_cuts: int
    has_piles: bool

    @classmethod
    def fit(
        cls,
        source: DataFrame,
        keys: Sequence[str],
        order: str,
        transform: Transform = unchanged,
    ) -> "KeySlices":
        """Compute slice boundaries for ``transform(source)``.

        The source is counted and sampled, so it should be a plain scan. The transform is applied
        only to the sample.
        """
        spark = source.sparkSession
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        slice_rows = max(
            min_rows, source.count() // (SLICES_PER_TASK * parallelism(spark))
        )
        stride = min(slice_rows, _SAMPLED_ROWS_PER_SLICE)
        position = row_number().over(Window.partitionBy(*keys).orderBy(order))
        bounds = (
            transform(source.sample(stride / slice_rows, seed=0))
            .select(*keys, order, position.alias("_position"))
            .filter(col("_position") % stride == 0)
            .groupBy(*keys)
            .agg(
                sort_array(collect_set(order)).alias("_cuts"),
                count("*").alias("_n_wanted"),
            )
            .withColumn("_hash", xxhash64(*keys))
        )
        # Collect the boundaries to the driver so that every use and task retry sees the same ones.
        collected = bounds.toArrow()
        n_bounds = [len(key_bounds) for key_bounds in collected["_cuts"]]
        return cls(
            tuple(keys),
            order,
            spark.createDataFrame(collected, bounds.schema).select(*keys, "_cuts"),
            cut_key_hashes=tuple(collected["_hash"].to_pylist()),
            max_cuts=max(n_bounds, default=0),
            has_piles=n_bounds != collected["_n_wanted"].to_pylist(),
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice. Use it on the output of ``label``."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.order)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in ``order`` within a key.

        An existing ``SLICE`` column is preserved, so consecutive steps can share one shuffle.
        """
        if SLICE in rows.columns:
            return rows
        if not self.max_cuts:
            # A literal is constant-folded out of only some sort orders, which causes extra sorts.
            return rows.select("*", pushdown_barrier(**{SLICE: lit(0)}))
        with_bounds = join_null_safe(rows, broadcast(self.cuts), self.keys, "left")
        return with_bucket_index(
            with_bounds, SLICE, self.order, "_cuts", self.max_cuts
        ).drop("_cuts")

    def aggregate_ties(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one labelled row per combination of keys and order value.

        Unless ``has_piles`` is set, downstream windows reuse this aggregation's shuffle and sort.
        """
        if self.has_piles:
            return self.label(rows.groupBy(self.order, *self.keys).agg(*aggregates))
        partitioned = self.label(rows).repartition(*self.keys, SLICE)
        return partitioned.groupBy(*self.keys, SLICE, self.order).agg(*aggregates)

    def label_with_margin(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Apply ``label`` and pad each slice with copies of the ``n_rows`` rows on either side.

        Window operations within that offset are then exact. Copies have ``is_margin`` set.
        """
        labelled = self.label(rows).withColumn("is_margin", lit(False))
        if not self.max_cuts:
            return labelled
        is_near_boundary = isnull(lag(SLICE, n_rows).over(self.window)) | isnull(
            lead(SLICE, n_rows).over(self.window)
        )
        margin_window = (
            Window.partitionBy(*self.keys)
            .orderBy(self.order)
            .rowsBetween(-n_rows, n_rows)
        )
        copies = (
            self._of_cut_keys(labelled)
            .withColumn("is_margin", is_near_boundary)
            .filter("is_margin")
            .withColumn("_nearby", collect_set(SLICE).over(margin_window))
            .withColumn(SLICE, explode(array_remove("_nearby", col(SLICE))))
        )
        return labelled.unionByName(copies.drop("_nearby"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Copy each row into every slice of its key, so that it can be joined to labelled rows."""
        with_bounds = join_null_safe(table, broadcast(self.cuts), self.keys, "left")
        slice_ids = sequence(lit(0), or_zero(array_size("_cuts")))
        return with_bounds.withColumn(SLICE, explode(slice_ids)).drop("_cuts")

    def with_previous(self, rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Add ``previous``: ``order`` and ``columns`` of the key's preceding row, or null.

        ``order`` must be unique within a key.
        """
        point = struct(self.order, *columns)
        with_carry = self._carry(
            rows, F.max(point), _before=lag("_summary").over(self._across)
        )
        previous = coalesce(lag(point).over(self.window), "_before")
        return with_carry.select(*rows.columns, previous.alias("previous"))

    def with_adjacent_orders(self, rows: DataFrame) -> DataFrame:
        """Add ``before`` and ``after``: the lag and lead of ``order`` within the key, or null.

        ``order`` must be unique within a key.
        """
        with_carry = self._carry(
            rows,
            struct(F.min(self.order).alias("first"), F.max(self.order).alias("last")),
            _before=lag("_summary.last").over(self._across),
            _after=lead("_summary.first").over(self._across),
        )
        return with_carry.select(
            *rows.columns,
            coalesce(lag(self.order).over(self.window), "_before").alias("before"),
            coalesce(lead(self.order).over(self.window), "_after").alias("after"),
        )

    def with_earlier_max(
        self, rows: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the maximum of ``value`` over the key's preceding rows; null for its first row."""
        with_carry = self._carry(
            rows,
            F.max(value),
            _before=F.max("_summary").over(_preceding_rows_window(self._across)),
        )
        preceding_max = greatest(
            F.max(value).over(_preceding_rows_window(self.window)), "_before"
        )
        return with_carry.select(*rows.columns, preceding_max.alias(output_col))

    def with_running_sum(self, rows: DataFrame, value: ColumnOrName) -> DataFrame:
        """Add ``running_sum``, up to and including each row, and the key's ``total``."""
        key_window = Window.partitionBy(*self.keys)
        with_carry = self._carry(
            rows,
            F.sum(value),
            _before=F.sum("_summary").over(_preceding_rows_window(self._across)),
            _elsewhere=F.sum("_summary").over(key_window) - col("_summary"),
        )
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return with_carry.select(
            *rows.columns,
            (F.sum(value).over(running_window) + or_zero("_before")).alias(
                "running_sum"
            ),
            (F.sum(value).over(slice_window) + or_zero("_elsewhere")).alias("total"),
        )

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Select the rows of split keys, using a filter instead of a join to allow pushdown."""
        hashes = ", ".join(map(str, self.cut_key_hashes)) or "NULL"
        return rows.filter(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")

    def _carry(
        self, rows: DataFrame, summary: Column, **carry_cols: Column
    ) -> DataFrame:
        """Label the rows and add columns computed from the ``_summary`` of the key's slices."""
        labelled = self.label(rows)
        slices = self._of_cut_keys(labelled).groupBy(*self.keys, SLICE)
        carry_df = (
            slices.agg(summary.alias("_summary"))
            .withColumns(carry_cols)
            .drop("_summary")
        )
        if not self.max_cuts:
            nulls = {
                name: lit(None).cast(carry_df.schema[name].dataType)
                for name in carry_cols
            }
            return labelled.withColumns(nulls)
        return join_null_safe(
            labelled, broadcast(carry_df), [*self.keys, SLICE], "left"
        )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
