"""Analysis of producer delivery reports, and retries of undelivered events."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from fleetwake.functions.clock import (
    epoch_micros,
    hour_start,
    time_bucket_index,
    slot_start,
)
from fleetwake.functions.rules import is_valid
from fleetwake.operators.codec import header, key_text
from fleetwake.operators.joins import lookup_join, materialize_with_size
from fleetwake.operators.keys import count_flags_by_key
from fleetwake.plans.producer.publish import PublishReport, read_published, send_events
from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.delivery_log import DeliveryLog
from fleetwake.sources.parquet import RowCounter
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import FolderTopic, Topic
from fleetwake.sources.versions import VersionedTable
from fleetwake.sources.workspace import truncate_lineage, resolve_work_dir

logger = logging.getLogger(__name__)

# An outage is a sequence of consecutive time slots that each reach the failure rate threshold
# and together reach the minimum failure count.
OUTAGE_SLOT_SECONDS = 300
OUTAGE_FAILURE_RATE = 0.25
OUTAGE_MIN_FAILURES = 3


def hourly_failures(reports: DataFrame) -> DataFrame:
    """Count failed deliveries and never-delivered events by hour and error."""
    deduped = reports.distinct().withColumn("hour_start", hour_start("reported_at"))
    hourly_totals = deduped.groupBy("hour_start").agg(count("*").alias("n_reports"))
    delivered_ids = reports.filter(isnull("error")).select("event_id").distinct()
    delivered = delivered_ids.withColumn("delivered", lit(True))
    return (
        deduped.filter(isnotnull("error"))
        .groupBy("hour_start", "error", "event_id")
        .agg(count("*").alias("n_failures"))
        .join(delivered, "event_id", "left")
        .groupBy("hour_start", "error")
        .agg(
            F.sum("n_failures").alias("n_failures"),
            count("*").alias("n_events"),
            count_if(isnull("delivered")).alias("n_never_delivered"),
        )
        .join(hourly_totals, "hour_start")
        .withColumn("failure_share", col("n_failures") / col("n_reports"))
        .drop("n_reports")
    )


def outages(reports: DataFrame) -> DataFrame:
    """Group consecutive time slots with a high delivery failure rate into outages."""
    failing_slots = (
        reports.distinct()
        .groupBy(time_bucket_index("reported_at", OUTAGE_SLOT_SECONDS).alias("slot"))
        .agg(count("*").alias("n_reports"), count("error").alias("n_failures"))
        .filter(col("n_failures") >= OUTAGE_FAILURE_RATE * col("n_reports"))
    )
    # An unpartitioned window is safe here because there are at most 288 slots per day.
    island_id = col("slot") - row_number().over(Window.orderBy("slot"))
    return (
        failing_slots.withColumn("run", island_id)
        .groupBy("run")
        .agg(
            slot_start(F.min("slot"), OUTAGE_SLOT_SECONDS).alias("start_time"),
            slot_start(F.max("slot") + 1, OUTAGE_SLOT_SECONDS).alias("end_time"),
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_failures").alias("n_failures"),
        )
        .filter(col("n_failures") >= OUTAGE_MIN_FAILURES)
        .drop("run")
    )


def delivery_states(
    events: DataFrame, reports: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the delivery state of each event id: rejected, unsent, failed, lost or in_topic."""
    counts = count_flags_by_key(
        "id",
        events.select("id", lit(True).alias("n_rows"), is_valid().alias("n_valid")),
        reports.distinct().select(
            col("event_id").alias("id"),
            isnull("error").alias("n_acks"),
            isnotnull("error").alias("n_failures"),
        ),
        messages.select(key_text().alias("id"), isnotnull("value").alias("n_messages")),
    )
    state = (
        when(col("n_messages") > 0, "in_topic")
        .when(col("n_acks") > 0, "lost")
        .when(col("n_failures") > 0, "failed")
        .when(col("n_valid") == 0, "rejected")
        .otherwise("unsent")
    )
    return counts.filter(col("n_rows") > 0).withColumn("state", state)


def find_undelivered_ids(reports: DataFrame) -> DataFrame:
    """Return the ids whose deliveries all failed, with ``n_failures`` and ``last_error``."""
    latest_first = struct(-epoch_micros("reported_at"), "error")
    return (
        reports.filter(isnotnull("error"))
        .distinct()
        .groupBy("event_id")
        .agg(
            count("*").alias("n_failures"),
            F.min(latest_first)["error"].alias("last_error"),
        )
        .join(
            reports.filter(isnull("error")).select("event_id").distinct(),
            "event_id",
            "anti",
        )
        .withColumnRenamed("event_id", "id")
    )


def republish_undelivered(
    events: DataFrame,
    reports: DataFrame,
    topic: Topic,
    unmatched_table: VersionedTable,
    log: DeliveryLog | None = None,
) -> PublishReport:
    """Republish the distinct valid events of undelivered ids, with failure details as headers.

    Undelivered ids with no valid event are written to ``unmatched_table``. The outcome is recorded
    in ``log``, so the retry is idempotent if ``reports`` is read from that same log.
    """
    undelivered = materialize_with_size(find_undelivered_ids(reports))
    valid_events = events.select(*EVENT_FIELDS).filter(is_valid())
    retries = truncate_lineage(
        lookup_join(
            valid_events,
            undelivered,
            ["id"],
            "inner",
            EVENT_FIELDS,
            lambda df: df.distinct(),
        )
    )
    unmatched = RowCounter(
        undelivered.rows.join(retries.select("id").distinct(), "id", "anti")
    )
    unmatched_table.replace(unmatched.rows)
    report = send_events(retries, topic, headers=["n_failures", "last_error"], log=log)
    if log:
        log.record(retries)
    logger.info("%s; %d owed ids have no valid event", report, unmatched.count)
    return report


def delivery_failures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery failures by hour and error."""
    return hourly_failures(read_table(spark, data_dir, "delivery_reports"))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect topic outages, ignoring isolated delivery failures."""
    return outages(read_table(spark, data_dir, "delivery_reports"))


def trace_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the delivery of each event from producer input to the topic."""
    return delivery_states(
        read_table(spark, data_dir, "location_events"),
        read_table(spark, data_dir, "delivery_reports"),
        read_table(spark, data_dir, "topic_messages"),
    )


def retry_failed_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish undelivered events to ``<work_dir>/topic`` and return its decoded messages."""
    output_dir = resolve_work_dir(spark, work_dir)
    topic = FolderTopic(f"{output_dir}/topic")
    republish_undelivered(
        read_table(spark, data_dir, "location_events"),
        read_table(spark, data_dir, "delivery_reports"),
        topic,
        VersionedTable(spark, f"{output_dir}/unmatched"),
    )
    extra_cols = {
        "message_key": key_text(),
        "n_failures": header("n_failures").cast("long"),
        "last_error": header("last_error"),
    }
    published = read_published(spark, topic, extra_cols)
    return published.select("message_key", *EVENT_FIELDS, "n_failures", "last_error")
