"""Reconciles the stream of producer acknowledgements with the stream of topic messages.

A stream-stream outer join emits an unmatched row only after the watermark passes it, and never
matches it afterwards. This job instead writes each acknowledgement immediately, confirmed or not,
and updates it if its message arrives later. Messages are stored without payloads in
``<output>/messages``, partitioned by date, so a batch reads only the dates its acknowledgements
need. The few pending acknowledgements are stored separately from the confirmed ones, which no
batch reads again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, collect_set, isnotnull, isnull, when
from pyspark.sql.types import StructType

from fleetwake.functions.clock import date_of, interval, seconds_between
from fleetwake.operators.codec import key_text
from fleetwake.sources.batches import DatedTable
from fleetwake.sources.tables import stream_table
from fleetwake.sources.topics import stream_messages
from fleetwake.sources.upserts import UpsertTable
from fleetwake.sources.workspace import cached
from fleetwake.streaming.runner import StreamJob, StreamSettings, start_foreach_batch

MAX_ACK_SECONDS = 600

_DELIVERY_KEY = ["offset", "partition", "event_id"]
_ACK_COLUMNS = ["event_id", "reported_at", "partition", "offset"]
_RESULT_SCHEMA = (
    "event_id string, reported_at timestamp_ntz, partition int, offset bigint,"
    " confirmed boolean, ack_seconds double"
)


def start_delivery_confirmation(
    reports: DataFrame, messages: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Maintain one row per acknowledgement, flagging whether a message matches it in time."""
    spark = messages.sparkSession
    acks = reports.filter(isnull("error")).select(*_ACK_COLUMNS)
    sent_messages = messages.filter(isnotnull("key")).select(
        key_text().alias("event_id"),
        "partition",
        "offset",
        col("timestamp").alias("sent_at"),
        date_of("timestamp").alias("sent_date"),
    )
    message_table = DatedTable(
        spark, f"{settings.output}/messages", sent_messages.schema, "sent_date"
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    period = ("reported_at", "reported_at")
    confirmed_table, pending_table = (
        UpsertTable(
            spark, f"{settings.output}/{name}", schema, _ACK_COLUMNS, period=period
        )
        for name in ("confirmed", "waiting")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_messages = batch.filter(isnotnull("sent_at"))
            message_table.append(new_messages, batch_id)
            ack_deadline = col("sent_at") + interval(MAX_ACK_SECONDS)
            candidate_acks = pending_table.read_near(
                new_messages, "sent_at", ack_deadline, batch_id
            )
            matched_acks = candidate_acks.join(new_messages, _DELIVERY_KEY, "semi")
            new_acks = batch.filter(isnull("sent_at")).select(*_ACK_COLUMNS)
            with (
                cached(
                    matched_acks.select(*_ACK_COLUMNS).union(new_acks).distinct()
                ) as acks_to_check,
                cached(_confirm_acks(acks_to_check, message_table)) as results,
            ):
                confirmed_table.upsert(results.filter("confirmed"), batch_id)
                pending_table.exchange(
                    matched_acks, results.filter("NOT confirmed"), batch_id
                )

    combined = acks.unionByName(sent_messages, allowMissingColumns=True)
    query = start_foreach_batch("confirmations", combined, process_batch, settings)
    return StreamJob(query, lambda: confirmed_table.read().union(pending_table.read()))


def _confirm_acks(acks: DataFrame, message_table: DatedTable) -> DataFrame:
    """Left-join acknowledgements to the stored messages, pruned by date and offset range."""
    reported_at = col("reported_at")
    sent_at = col("sent_at")
    min_sent_at = reported_at - interval(MAX_ACK_SECONDS)
    dates, min_offset, max_offset = acks.agg(
        array_union(
            collect_set(date_of(min_sent_at)), collect_set(date_of(reported_at))
        ),
        F.min("offset"),
        F.max("offset"),
    ).first()
    candidates = message_table.read(dates).filter(
        col("offset").between(min_offset, max_offset)
    )
    latency = when(
        sent_at.between(min_sent_at, reported_at), seconds_between(sent_at, reported_at)
    )
    return acks.join(candidates, _DELIVERY_KEY, "left").select(
        *_ACK_COLUMNS,
        latency.isNotNull().alias("confirmed"),
        latency.alias("ack_seconds"),
    )


def stream_confirm_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check every acknowledged delivery against the topic and return its confirmation status."""
    return start_delivery_confirmation(
        stream_table(spark, data_dir, "delivery_reports"),
        stream_messages(spark, data_dir),
        StreamSettings.catch_up(spark, work_dir),
    ).wait()
