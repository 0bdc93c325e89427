"""Sessionization into activity spans that merge incrementally as events arrive in any order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fleetwake.functions.clock import interval, time_bucket_index


def to_spans(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows into spans ``(key, first_time, last_time, *aggregates)``.

    No gap within a time bucket of ``gap_seconds`` can exceed that length, so each bucket is one
    span. This is a plain aggregation that reduces even a hot key to one row per bucket.
    """
    return (
        df.groupBy(key, time_bucket_index(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *aggregates,
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(key).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("first_time") > col("_reach") + interval(gap_seconds)
    return (
        spans.withColumn("_reach", max_previous_end)
        .withColumn("_span", count_if(is_span_start).over(window))
        .groupBy(key, "_span")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *aggregates,
        )
        .drop("_span")
    )
