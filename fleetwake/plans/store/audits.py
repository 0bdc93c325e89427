"""Audits that verify consumed messages were written to the stored table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from fleetwake.operators.codec import decode_events
from fleetwake.operators.keys import count_flags_by_key
from fleetwake.plans.topic.progress import with_consumed_flag
from fleetwake.sources.landed import batch_file_name
from fleetwake.sources.tables import read_table


def batch_files(stored: DataFrame) -> DataFrame:
    """Return the name and row count of each batch output file."""
    files = stored.groupBy("batch_id", "written_at").agg(count("*").alias("n_rows"))
    file_name = batch_file_name("written_at", "batch_id").alias("file_name")
    return files.select("batch_id", "written_at", file_name, "n_rows")


def batch_statuses(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile each batch's planned row count with the rows and files it wrote."""
    planned = batches.groupBy("batch_id").agg(
        F.sum(col("end_offset") - col("start_offset")).alias("n_planned"),
        bool_and(isnotnull("committed_at")).alias("committed"),
    )
    written = stored.groupBy("batch_id").agg(
        count("*").alias("n_stored"), count_distinct("written_at").alias("n_files")
    )
    n_planned = col("n_planned")
    n_stored = col("n_stored")
    status = (
        when(n_planned.isNull(), "unplanned")
        .when(~col("committed"), "uncommitted")
        .when(col("n_files") > 1, "doubled")
        .when((n_planned == 0) & (n_stored == 0), "empty")
        .when(n_stored == 0, "lost")
        .when(n_stored < n_planned, "short")
        .when(n_stored > n_planned, "surplus")
        .otherwise("ok")
    )
    joined = planned.join(written, "batch_id", "full").fillna(
        0, ["n_stored", "n_files"]
    )
    return joined.withColumn("status", status)


def id_statuses(
    messages: DataFrame, stored: DataFrame, batches: DataFrame
) -> DataFrame:
    """Reconcile topic, consumed and stored record counts for each event id."""
    events = decode_events(
        with_consumed_flag(messages, batches), ["id"], carry=["is_consumed"]
    )
    counts = count_flags_by_key(
        "id",
        events.select(
            "id", lit(True).alias("n_messages"), col("is_consumed").alias("n_consumed")
        ),
        stored.select("id", lit(True).alias("n_stored")),
    )
    n_messages = col("n_messages")
    n_consumed = col("n_consumed")
    n_stored = col("n_stored")
    status = (
        when(n_messages == 0, "store_only")
        .when(n_stored < n_consumed, "missing")
        .when(n_stored > n_consumed, "surplus")
        .when(n_consumed < n_messages, "pending")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def list_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the output files of each stored batch, to help locate faulty ones."""
    return batch_files(read_table(spark, data_dir, "stored_locations"))


def audit_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that were lost, duplicated or partially written."""
    return batch_statuses(
        read_table(spark, data_dir, "consumer_batches"),
        read_table(spark, data_dir, "stored_locations"),
    )


def reconcile_topic_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ids whose stored row count differs from their consumed message count."""
    return id_statuses(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "stored_locations"),
        read_table(spark, data_dir, "consumer_batches"),
    )
