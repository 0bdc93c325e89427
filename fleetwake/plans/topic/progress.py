"""Consumer progress and lag, derived from the offset ranges that the consumer saved."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    stack,
    when,
)

from fleetwake.functions.clock import seconds_between, time_bucket_index, slot_start
from fleetwake.functions.columns import or_zero
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.slices import with_bucket_index
from fleetwake.operators.validate import require_offsets
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import PartitionOffsets

_HOUR_SECONDS = 3600
_NEVER_CONSUMED = 2**62


def get_committed_offsets(batches: DataFrame) -> PartitionOffsets:
    """Return the highest committed end offset for each partition."""
    committed = batches.filter(isnotnull("committed_at")).groupBy("partition")
    return dict(committed.agg(F.max("end_offset")).dropna().collect())


def with_consumed_flag(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``is_consumed``: whether the offset is below its partition's committed offset."""
    committed_offsets = from_json(
        lit(json.dumps(get_committed_offsets(batches))), "map<string, long>"
    )
    is_consumed = col("offset") < committed_offsets[col("partition").cast("string")]
    return require_offsets(messages).withColumn(
        "is_consumed", is_consumed.eqNullSafe(True)
    )


def hourly_lag(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each partition's end-of-hour backlog and the age of its oldest pending message.

    A message is pending from the hour it arrives until the first commit past its offset. The
    backlog is therefore a running sum of arrived minus consumed messages, with one row per
    partition and hour, which avoids joining every message to every hour.
    """
    hour_window = Window.partitionBy("partition").orderBy("hour")
    commits = (
        batches.filter(isnotnull("committed_at"))
        .groupBy("partition", _next_hour("committed_at").alias("hour"))
        .agg(F.max("end_offset").alias("position"))
        .withColumn("position", F.max("position").over(hour_window))
    )
    timeline = (
        _backlog_changes(require_offsets(messages), commits)
        .unionByName(commits, allowMissingColumns=True)
        .groupBy("partition", "hour")
        .agg(
            bool_or(col("change") > 0).alias("has_messages"),
            F.sum("change").alias("change"),
            F.min("oldest_leaving").alias("oldest_leaving"),
            F.max("position").alias("position"),
        )
    )
    later_hours_window = hour_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    as_of = slot_start("hour", _HOUR_SECONDS)
    lag = when(col("n_waiting") > 0, seconds_between("oldest", as_of)).otherwise(0.0)
    return (
        timeline.withColumns(
            {
                "committed_offset": F.max("position").over(hour_window),
                "n_waiting": F.sum("change").over(hour_window),
                "oldest": F.min("oldest_leaving").over(later_hours_window),
            }
        )
        .filter("has_messages")
        .select(
            "partition",
            as_of.alias("as_of"),
            "committed_offset",
            "n_waiting",
            lag.alias("lag_seconds"),
        )
    )


def _next_hour(time_col: str) -> Column:
    return time_bucket_index(time_col, _HOUR_SECONDS) + 1


def _backlog_changes(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Emit a backlog increment and decrement row per partition, arrival hour and commit hour."""
    commit_history = broadcast_if_small(
        commits.groupBy("partition").agg(
            sort_array(collect_list("hour")).alias("hours"),
            sort_array(collect_list("position")).alias("positions"),
        )
    )
    max_commits = commit_history.agg(or_zero(F.max(size("hours")))).first()[0]
    bucketed = with_bucket_index(
        messages.join(commit_history, "partition", "left"),
        "rung",
        "offset",
        "positions",
        max_commits,
    )
    cohorts = bucketed.groupBy(
        "partition",
        _next_hour("timestamp").alias("arrived"),
        coalesce(get("hours", "rung"), lit(_NEVER_CONSUMED)).alias("passed"),
    ).agg(count("*").alias("n_messages"), F.min("timestamp").alias("oldest"))
    increment = ("arrived", "n_messages", lit(None))
    decrement = (greatest("arrived", "passed"), -col("n_messages"), "oldest")
    changes = stack(lit(2), *increment, *decrement).alias(
        "hour", "change", "oldest_leaving"
    )
    return cohorts.select("partition", changes)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly consumer lag for each partition."""
    return hourly_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "consumer_batches"),
    )
