"""Exact Douglas-Peucker simplification of lines of any length.

The algorithm splits a line at its farthest point and processes the two segments independently.
Short segments are simplified in NumPy. A line that is too long for one task is first divided into
consecutive buckets (the ``lot`` column), which are materialized once along with their convex hull
vertices. A bucket's maximum distance is always attained at a hull vertex, so the vertices can
replace the interior of a long segment. Each iteration then reads only a few of the segment's
buckets and writes only the bounds of the new segments.

Each iteration splits every long segment at its farthest point. On a repetitive line, such as a bus
route, that would split off only a few points, so a task also performs every split near the
segment's endpoints, up to the first one that falls in its interior.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fleetwake.functions.columns import floor_div
from fleetwake.kernels.polylines import hull_corners, simplify_batches
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.slices import KeySlices
from fleetwake.session import parallelism
from fleetwake.sources.workspace import materialize, save

# A line is split if it exceeds the average number of points per task, clamped to these bounds.
MIN_TASK_POINTS = 200_000
MAX_TASK_POINTS = 1_000_000

# Task capacity in buckets. Some are reserved for each segment endpoint, and the rest for hulls.
_BUCKETS_PER_TASK = 10
_BUCKETS_PER_ENDPOINT = 4


def simplify_lines(
    points: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    max_task_points: int | None = None,
) -> DataFrame:
    """Simplify each line identified by ``keys`` and return the retained points without flags.

    ``points`` has a long ``step`` that orders a line, the doubles ``x`` and ``y``, and the flags
    ``opens`` and ``closes`` on a line's first and last point. It is scanned several times. Ties
    in distance are broken in favour of the earliest point.
    """
    if max_task_points is None:
        avg_task_points = points.count() // parallelism(points.sparkSession)
        max_task_points = min(max(avg_task_points, MIN_TASK_POINTS), MAX_TASK_POINTS)
    keys = list(keys)
    max_task_points = max(max_task_points, 2)
    first = lit(1).cast("long")
    # A segment spans the 1-based positions "head" to "tail", inclusive.
    lines = points.groupBy(*keys).agg(first.alias("head"), count("*").alias("tail"))
    long_lines = save(lines.filter(col("tail") > max_task_points))
    segmented = points.withColumn("head", first)
    if long_lines.n_rows:
        long_line_keys = broadcast_if_small(long_lines.rows.select(*keys))
        buckets = _Lots.cut(
            points.join(long_line_keys, keys, "semi"), keys, max_task_points
        )
        split_lines = buckets.in_short_parts(long_lines.rows, tolerance).select(
            *segmented.columns
        )
        segmented = segmented.join(long_line_keys, keys, "anti").unionByName(
            split_lines
        )
    segmented = segmented.withColumn("is_stand_in", lit(False))
    simplified = _simplify_partitions(segmented, [*keys, "head"], tolerance)
    is_duplicate_endpoint = col("opens") & (col("head") > 1)
    return (
        simplified.filter(~is_duplicate_endpoint)
        .select(*points.columns)
        .drop("opens", "closes")
    )


def _simplify_partitions(
    points: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    sorted_points = points.repartition(*keys).sortWithinPartitions(
        xxhash64(*keys), *keys, "step"
    )
    return sorted_points.mapInArrow(
        partial(simplify_batches, tolerance=tolerance), points.schema
    )


@dataclass(frozen=True)
class _Lots:
    """Points of long lines with their ``position`` and bucket (``lot``), and the bucket hulls."""

    keys: list[str]
    points: DataFrame
    hulls: DataFrame
    lot_points: int
    max_task_points: int

    @classmethod
    def cut(cls, points: DataFrame, keys: list[str], max_task_points: int) -> "_Lots":
        bucket_size = max(1, max_task_points // _BUCKETS_PER_TASK)
        numbered = KeySlices.fit(points, keys, "step").with_running_sum(points, lit(1))
        numbered = numbered.withColumnRenamed("running_sum", "position").drop("total")
        points = materialize(
            numbered.withColumn("lot", floor_div("position", bucket_size))
        )
        hulls = materialize(
            points.groupBy(*keys, "lot").applyInArrow(hull_corners, points.schema)
        )
        return cls(keys, points, hulls, bucket_size, max_task_points)

    def in_short_parts(self, segments: DataFrame, tolerance: float) -> DataFrame:
        """Split segments until each fits in a task or is flat, and return their points."""
        is_long = ~col("is_flat") & (col("tail") - col("head") >= self.max_task_points)
        completed, n_long = [], 1
        while n_long:
            ends, interiors = self._ends_and_middles(segments)
            reduced = save(ends.unionByName(self._merged_hulls(interiors)))
            split = save(
                self._split(reduced.rows, interiors, tolerance),
                n_long=count_if(is_long),
            )
            reduced.discard()
            completed.append(split.rows.filter(~is_long))
            segments = split.rows.filter(is_long).drop("is_flat")
            n_long = split.metrics["n_long"]
        segments = reduce(DataFrame.union, completed)
        points = self._of_parts(self.points, segments, sequence(*self._end_lots))
        return points.filter(~col("is_flat") | col("opens") | col("closes"))

    @property
    def _end_lots(self) -> tuple[Column, Column]:
        return floor_div("head", self.lot_points), floor_div("tail", self.lot_points)

    def _of_parts(
        self, df: DataFrame, segments: DataFrame, buckets: Column
    ) -> DataFrame:
        """Return the rows in the given buckets of each segment, pruning others at the scan."""
        segment_buckets = broadcast_if_small(
            segments.withColumn("lot", explode(buckets))
        )
        bucket_ids = (
            ", ".join(map(str, segment_buckets.agg(collect_set("lot")).first()[0]))
            or "NULL"
        )
        position = col("position")
        head = col("head")
        tail = col("tail")
        return (
            df.filter(f"lot IN ({bucket_ids})")
            .join(segment_buckets, [*self.keys, "lot"])
            .filter(position.between(head, tail))
            .withColumns({"opens": position == head, "closes": position == tail})
        )

    def _ends_and_middles(self, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all points near each segment's endpoints, and hull vertices for its interior."""
        first, last = self._end_lots
        buckets = sequence(first, last)
        outer = F.filter(
            buckets, lambda b: least(b - first, last - b) < _BUCKETS_PER_ENDPOINT
        )
        ends = self._of_parts(self.points, segments, outer).withColumn(
            "is_stand_in", lit(False)
        )
        interiors = self._of_parts(self.hulls, segments, array_except(buckets, outer))
        return ends, interiors.withColumn("is_stand_in", lit(True))

    def _merged_hulls(self, vertices: DataFrame) -> DataFrame:
        """Merge the hulls of each task-sized group of buckets and return the remaining vertices."""
        grouped = vertices.withColumn("task", floor_div("lot", _BUCKETS_PER_TASK))
        by_task = grouped.groupBy(*self.keys, "head", "task")
        return by_task.applyInArrow(hull_corners, grouped.schema).drop("task")

    def _split(
        self, reduced: DataFrame, interiors: DataFrame, tolerance: float
    ) -> DataFrame:
        """Split segments at this iteration's retained points, marking unsplit ones ``is_flat``."""
        keys = [*self.keys, "head", "tail"]
        position = col("position")
        chords = broadcast_if_small(
            reduced.groupBy(*keys).agg(
                F.max(when(col("opens"), struct("x", "y"))).alias("start"),
                F.max(when(col("closes"), struct("x", "y"))).alias("end"),
                (count("*") <= self.max_task_points).alias("fits"),
            )
        )
        # A hull gives the maximum distance, but breaking ties by position needs the full bucket.
        farthest = _find_farthest_points(
            reduced.unionByName(interiors).join(chords, keys), keys, tolerance
        )
        bucket = array(floor_div("lead", self.lot_points))
        candidates = self._of_parts(
            self.points, farthest.withColumnRenamed("position", "lead"), bucket
        )
        retained = [
            reduced.filter("opens OR closes"),
            _find_farthest_points(candidates, keys, tolerance),
            _simplify_partitions(
                reduced.join(chords.filter("fits"), keys, "semi"), keys, tolerance
            ),
        ]
        anchors = reduce(
            DataFrame.union, (df.select(*keys, position) for df in retained)
        )
        next_position = lead(position).over(Window.partitionBy(*keys).orderBy(position))
        pairs = (
            anchors.distinct()
            .withColumn("following", next_position)
            .dropna(subset="following")
        )
        return pairs.select(
            *self.keys,
            position.alias("head"),
            col("following").alias("tail"),
            ((position == col("head")) & (col("following") == col("tail"))).alias(
                "is_flat"
            ),
        )


def _find_farthest_points(
    points: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    """Return the ``position`` of each segment's farthest point, if it exceeds the tolerance."""
    farthest = F.min(
        struct((-_segment_distance_expr()).alias("negated_distance"), "position")
    )
    per_segment = points.groupBy(*keys, "start", "end").agg(farthest.alias("farthest"))
    above_tolerance = per_segment.filter(-col("farthest.negated_distance") > tolerance)
    return above_tolerance.select(*keys, "start", "end", "farthest.position")


def _segment_distance_expr() -> Column:
    """Mirror ``segment_distance``, in the same operation order so floating-point ties agree."""
    dx, dy = (col(f"end.{axis}") - col(f"start.{axis}") for axis in "xy")
    px, py = (col(axis) - col(f"start.{axis}") for axis in "xy")
    qx, qy = (col(axis) - col(f"end.{axis}") for axis in "xy")
    length_squared = dx * dx + dy * dy
    dot = px * dx + py * dy
    cross = px * dy - py * dx
    return sqrt(
        when(dot <= 0, px * px + py * py)
        .when(dot >= length_squared, qx * qx + qy * qy)
        .otherwise(cross * cross / length_squared)
    )
