"""Maintenance jobs for the stored table. Each writes its own table and never modifies the input."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fleetwake.functions.clock import date_of, event_time
from fleetwake.functions.columns import all_null, or_zero
from fleetwake.operators.codec import decode_events
from fleetwake.operators.joins import lookup_join, range_join
from fleetwake.operators.validate import require_offsets
from fleetwake.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS, event_schema
from fleetwake.sources.parquet import RowCounter
from fleetwake.sources.tables import read_table
from fleetwake.sources.tiers import TieredTable
from fleetwake.sources.versions import VersionedTable
from fleetwake.sources.workspace import truncate_lineage, resolve_work_dir

logger = logging.getLogger(__name__)

RETENTION_DAYS = 7


def compact(stored: DataFrame, target: VersionedTable) -> DataFrame:
    """Drop all-null events, deduplicate the rest and write them partitioned by event date.

    The write is committed only if ``n_copies`` sums to the number of non-empty input rows.
    """
    events = stored.filter(~all_null(EVENT_FIELDS))
    input_stats = Observation()
    deduped = (
        events.observe(input_stats, count("*").alias("n_rows"))
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("n_copies"), F.min("written_at").alias("first_written_at")
        )
        .withColumn("event_date", date_of(event_time()))
    )

    def validate_row_count(written: DataFrame) -> None:
        n_written = written.agg(or_zero(F.sum("n_copies"))).first()[0]
        if n_written and n_written == input_stats.get["n_rows"]:
            return
        # Task retries can inflate the observed count, so recount the input before failing.
        if n_written != (n_expected := events.count()):
            raise RuntimeError(
                f"the new table stands for {n_written} rows, not {n_expected}"
            )

    return target.replace(deduped, ["event_date"], validate_row_count)


def latest_per_id(events: DataFrame, *order_cols: str) -> DataFrame:
    """Return the latest event per non-null id by ``order_cols``, breaking ties by field values."""
    latest = F.max(struct(*order_cols, *EVENT_FIELDS[1:])).alias("latest")
    latest_events = events.filter(isnotnull("id")).groupBy("id").agg(latest)
    return latest_events.select("id", "latest.*").select(*EVENT_FIELDS)


def merge_events(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by id, and label each row with the ``action`` taken."""
    old, new = col("old"), col("new")
    values = struct(*EVENT_FIELDS[1:])
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        current.select("id", values.alias("old"))
        .join(incoming.select("id", values.alias("new")), "id", "full")
        .select("id", coalesce(new, old).alias("values"), action.alias("action"))
        .select("id", "values.*", "action")
    )


def merge_messages(messages: DataFrame, target: VersionedTable) -> DataFrame:
    """Upsert the latest event for each id in ``messages`` into a table keyed by id."""
    order_cols = ["message_time", *MESSAGE_POSITION_COLUMNS]
    incoming = latest_per_id(decode_events(messages, carry=order_cols), *order_cols)
    return target.replace(merge_events(target.read(event_schema()), incoming))


def repair_batches(
    stored: DataFrame,
    batches: DataFrame,
    messages: DataFrame,
    target: VersionedTable,
    incomplete_table: VersionedTable,
) -> DataFrame:
    """Rewrite the table, keeping each batch's first write and backfilling lost batches.

    A batch is lost if it was committed but has no stored rows. Batches that can no longer be fully
    restored from the topic are listed in ``incomplete_table``.
    """
    writes = truncate_lineage(
        stored.groupBy("batch_id").agg(
            F.min("written_at").alias("first_write"),
            F.max("written_at").alias("last_write"),
        )
    )
    duplicate_batches = writes.filter(col("first_write") < col("last_write"))
    deduped = lookup_join(
        stored, duplicate_batches, ["batch_id"], "left", EVENT_FIELDS
    ).filter(isnull("first_write") | (col("written_at") == col("first_write")))

    uncommitted = batches.filter(isnull("committed_at")).select("batch_id")
    lost = batches.join(
        writes.select("batch_id").union(uncommitted), "batch_id", "anti"
    ).select("batch_id", "partition", "start_offset", "end_offset")
    messages = require_offsets(messages)
    retained = range_join(
        messages, lost, ["partition"], "offset", "start_offset", "end_offset"
    )
    restored = decode_events(retained, carry=["batch_id"])

    repaired = target.replace(
        deduped.select("batch_id", lit("stored").alias("origin"), *EVENT_FIELDS).union(
            restored.select("batch_id", lit("restored"), *EVENT_FIELDS)
        )
    )
    incomplete = RowCounter(_find_incomplete_batches(lost, repaired))
    incomplete_table.replace(incomplete.rows)
    logger.info("%d lost batches could not be fully restored", incomplete.count)
    return repaired


def _find_incomplete_batches(lost: DataFrame, repaired: DataFrame) -> DataFrame:
    restored_counts = (
        repaired.filter(col("origin") == "restored").groupBy("batch_id").count()
    )
    return (
        lost.groupBy("batch_id")
        .agg(F.sum(col("end_offset") - col("start_offset")).alias("n_planned"))
        .join(restored_counts, "batch_id", "left")
        .select("batch_id", "n_planned", or_zero("count").alias("n_restored"))
        .filter(col("n_restored") < col("n_planned"))
    )


def apply_retention(
    stored: DataFrame, target: TieredTable, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Append new rows to the tiered table, archive expired dates and return both tiers.

    The live tier covers the last ``retention_days`` dates up to the latest write. Batch files that
    are already loaded are skipped, so the input may be the full table, the live tier plus new rows,
    or only new rows, without creating duplicates.
    """
    file_keys = ["batch_id", "written_at"]
    input_dates = stored.agg(collect_set(date_of("written_at"))).first()[0]
    latest_date = max([*input_dates, *target.dates("live")], default=date.min)
    cutoff_date = date.fromordinal(max(1, latest_date.toordinal() - retention_days + 1))
    loaded_files = target.read(input_dates).select(*file_keys).distinct()
    target.add(
        lookup_join(stored, loaded_files, file_keys, "anti", EVENT_FIELDS), cutoff_date
    )
    target.archive_before(cutoff_date)
    return target.read()


def tier_summary(tiered: DataFrame) -> DataFrame:
    """Count rows, batch files and ids by date and tier in the output of ``apply_retention``."""
    return tiered.groupBy("written_date", "tier").agg(
        count("*").alias("n_rows"),
        count_distinct("batch_id", "written_at").alias("n_files"),
        count_distinct("id").alias("n_ids"),
    )


def compact_stored_locations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact batch files into ``<work_dir>/compacted``, deduplicated and partitioned by date."""
    target = VersionedTable(spark, f"{resolve_work_dir(spark, work_dir)}/compacted")
    return compact(read_table(spark, data_dir, "stored_locations"), target)


def merge_topic_into_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the topic into ``<work_dir>/by_id``, initialized from the stored events."""
    target = VersionedTable(spark, f"{resolve_work_dir(spark, work_dir)}/by_id")
    if not target.version():
        target.replace(
            latest_per_id(read_table(spark, data_dir, "stored_locations"), "written_at")
        )
    return merge_messages(read_table(spark, data_dir, "topic_messages"), target)


def repair_lost_and_doubled_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``<work_dir>/repaired`` with duplicate batches removed and lost batches restored."""
    output_dir = resolve_work_dir(spark, work_dir)
    return repair_batches(
        read_table(spark, data_dir, "stored_locations"),
        read_table(spark, data_dir, "consumer_batches"),
        read_table(spark, data_dir, "topic_messages"),
        VersionedTable(spark, f"{output_dir}/repaired"),
        VersionedTable(spark, f"{output_dir}/shortfalls"),
    )


def expire_old_locations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a 7-day live tier and an archive tier to ``<work_dir>/tiers``, and summarize them."""
    stored = read_table(spark, data_dir, "stored_locations")
    target = TieredTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/tiers", stored.schema
    )
    return tier_summary(apply_retention(stored, target))
