"""Batch exports of the messages retained in the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from fleetwake.functions.clock import time_bucket_index, slot_start
from fleetwake.functions.columns import all_null
from fleetwake.operators.codec import decode_events
from fleetwake.operators.validate import require_offsets
from fleetwake.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS, event_schema
from fleetwake.sources.landed import batch_file_name
from fleetwake.sources.parquet import export_parquet, write_named_files
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import resolve_work_dir


def write_period_files(
    messages: DataFrame,
    path: str,
    period_seconds: int = 3600,
    parts_per_period: int = 1,
) -> None:
    """Write one file of events per period of message time, overwriting any existing file for it.

    Files are named ``locations_<start>_<batch id>.parquet``, where the batch id counts periods
    since the Unix epoch. Parsing runs in parallel, but each file is written by a single task. If
    a period is too large for one task, ``parts_per_period`` hash-partitions each period into that
    many numbered files.
    """
    events = decode_events(messages, carry=["message_time", *MESSAGE_POSITION_COLUMNS])
    batch_id = time_bucket_index("message_time", period_seconds)
    part = pmod(xxhash64("*"), lit(parts_per_period)) if parts_per_period > 1 else None
    file_name = batch_file_name(slot_start(batch_id, period_seconds), batch_id, part)
    write_named_files(events.select(file_name.alias("file_name"), *EVENT_FIELDS), path)


def list_period_files(spark: SparkSession, path: str) -> DataFrame:
    """Count rows, all-null rows and distinct ids per file written by ``write_period_files``."""
    events = spark.read.schema(event_schema()).parquet(path)
    file_stats = events.groupBy(col("_metadata.file_name")).agg(
        count("*").alias("n_rows"),
        count_if(all_null(EVENT_FIELDS)).alias("n_null_rows"),
        count_distinct("id").alias("n_ids"),
    )
    batch_id = regexp_extract("file_name", r"_(-?\d+)\.", 1).cast("long")
    return file_stats.select(batch_id.alias("batch_id"), "*")


def latest_by_key(messages: DataFrame) -> DataFrame:
    """Return the latest event for each partition and key, following log compaction semantics.

    A null value is a tombstone that deletes its key. Messages without a key are ignored.
    """
    keyed = require_offsets(messages).filter(isnotnull("key"))
    keyed = keyed.withColumn("is_deletion", isnull("value"))
    return (
        decode_events(keyed, carry=["key", *MESSAGE_POSITION_COLUMNS, "is_deletion"])
        .groupBy("key", "partition")
        .agg(
            F.max("offset").alias("offset"),
            count("*").alias("n_versions"),
            max_by(struct("is_deletion", *EVENT_FIELDS), "offset").alias("last"),
        )
        .select(*MESSAGE_POSITION_COLUMNS, "n_versions", "last.*")
        .filter(~col("is_deletion"))
        .drop("is_deletion")
    )


def backfill_hourly_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    parts_per_hour: int = 1,
) -> DataFrame:
    """Write the topic to ``<work_dir>/hourly`` as one file per hour, and list those files."""
    path = f"{resolve_work_dir(spark, work_dir)}/hourly"
    messages = read_table(spark, data_dir, "topic_messages")
    write_period_files(messages, path, parts_per_period=parts_per_hour)
    return list_period_files(spark, path)


def topic_snapshot_by_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the latest event per key to ``<work_dir>/snapshot``, overwriting the last export."""
    snapshot = latest_by_key(read_table(spark, data_dir, "topic_messages"))
    return export_parquet(snapshot, f"{resolve_work_dir(spark, work_dir)}/snapshot")
