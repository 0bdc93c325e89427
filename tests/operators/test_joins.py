import pytest
from pyspark.sql.functions import count, lit, repeat, spark_partition_id

from fleetwake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    materialize_with_size,
    range_join,
)
from tests.support.compare import assert_same_rows
from tests.support.session import get_physical_plan, session_settings


def create_skewed_df(spark):
    return spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def test_broadcast_limit_is_measured_in_bytes_not_rows(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert materialize_with_size(spark.range(100))[1]
        assert not materialize_with_size(
            spark.range(1).select(repeat(lit("x"), 6000).alias("text"))
        )[1]


def test_lookup_join_broadcasts_small_table(spark):
    joined_df = lookup_join(
        create_skewed_df(spark), spark.range(5).toDF("key"), ["key"], "inner", ["id"]
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert joined_df.count() == 30_003


@pytest.mark.usefixtures("large_scale_paths")
def test_lookup_join_with_large_table_spreads_skewed_key_across_partitions(spark):
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "true AS found")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            create_skewed_df(spark), lookup_df, ["key"], "left", ["id"]
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("found"))
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == 90_000
    assert sum(row[2] for row in partition_counts) == 60_000
    assert max(row[1] for row in partition_counts) < 20_000


def test_range_join_handles_overlapping_ranges_of_any_length(spark):
    max_long = 2**63 - 1
    spans = [
        (0, 1),
        (63, 65),
        (5, 5),
        (9, 2),
        (0, 64),
        (60, 2**40),
        (-max_long, max_long),
        (2**62, max_long),
    ]
    positions = [-1, 0, 1, 5, 63, 64, 65, 2**40 - 1, 2**40, max_long - 1, max_long]
    ranges_df = spark.createDataFrame(
        [(1, *span) for span in spans], "key int, start long, end long"
    )
    point_rows = [(key, pos) for pos in positions for key in (1, 2)]
    points_df = spark.createDataFrame(point_rows, "key int, at long")
    joined_df = range_join(points_df, ranges_df, ["key"], "at", "start", "end")
    expected = [
        (1, pos, *span)
        for pos in positions
        for span in spans
        if span[0] <= pos < span[1]
    ]
    assert_same_rows(joined_df, expected)
    assert "NestedLoop" not in get_physical_plan(joined_df)
