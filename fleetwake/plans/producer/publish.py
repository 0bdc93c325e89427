"""Producer jobs that generate or read events, validate them and publish them keyed by id."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    json_object_keys,
    lit,
    xxhash64,
)

from fleetwake.functions.clock import event_time, time_bucket_index
from fleetwake.operators.codec import (
    decode_events,
    encode_events,
    header,
    key_text,
    payload_text,
)
from fleetwake.operators.generate import generate_events
from fleetwake.operators.validate import require_valid, split_events
from fleetwake.plans.producer.requests import DEFAULT_NUM_MESSAGES, parse_requests
from fleetwake.schema import DEFAULT_TOPIC, PRODUCED_NUMBER
from fleetwake.sources.delivery_log import DeliveryLog
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import write_parquet
from fleetwake.sources.tables import read_table
from fleetwake.sources.topics import FolderTopic, Topic
from fleetwake.sources.workspace import MaterializedTable, save, resolve_work_dir

logger = logging.getLogger(__name__)

# Message headers that link a generated event to its request.
REQUEST_HEADERS = ("request_id", "seq")

# Sentinel hour bucket for events with no event time.
_UNDATED_SENTINEL = -(2**40)

# Every send scans its source table, so a failed batch with at most this fraction of the rows is
# materialized separately. That is roughly every second split, as writes cost more than scans.
_MATERIALIZE_FRACTION = 1 / 3


@dataclass(frozen=True)
class PublishReport:
    """Metrics for a publish run. ``seconds`` includes waiting for the last acknowledgement."""

    n_published: int
    seconds: float
    n_rejected: int = 0
    n_failed: int = 0

    @property
    def messages_per_second(self) -> float:
        """Average throughput of the run."""
        return self.n_published / self.seconds if self.seconds else 0.0

    def __str__(self) -> str:
        return (
            f"published {self.n_published} messages in {self.seconds:.2f} s"
            f" ({self.messages_per_second:.2f} per second),"
            f" failed {self.n_failed}, rejected {self.n_rejected}"
        )


def send_events(
    events: DataFrame,
    topic: Topic,
    headers: Sequence[str] = (),
    delivery_id: str | None = None,
    log: DeliveryLog | None = None,
) -> PublishReport:
    """Publish validated events. Failures are recorded in ``log``, if given, and re-raised."""
    try:
        return PublishReport(
            *topic.publish(encode_events(events, headers), delivery_id)
        )
    except Exception as error:
        logger.exception("delivery to topic %s failed", topic.name)
        if log:
            log.record(events, error)
        raise


def send_with_split_retry(
    events: DataFrame, topic: Topic, log: DeliveryLog
) -> PublishReport:
    """Publish validated events, bisecting failed batches, and log each event's outcome.

    All events are first sent as one batch. A failed batch is split in two by event time and retried
    recursively; if a single hour fails, its events are recorded as failed. A folder topic discards
    a failed send entirely, but Kafka may keep part of it, so retries can produce duplicates.
    """
    hour = coalesce(time_bucket_index(event_time(), 3600), lit(_UNDATED_SENTINEL))
    materialized = save(events.withColumn("hour", hour), hours=collect_set("hour"))
    reports: list[PublishReport] = []

    @cache
    def count_rows_by_hour() -> dict[int, int]:
        return dict(materialized.rows.groupBy("hour").count().collect())

    def send_batch(table: MaterializedTable, hours: list[int]) -> None:
        batch = _filter_hour_range(table, hours)
        try:
            delivery = topic.publish(encode_events(batch))
        except Exception as error:
            if len(hours) > 1:
                split_and_retry(table, hours)
            else:
                reports.append(PublishReport(0, 0, n_failed=log.record(batch, error)))
        else:
            log.record(batch)
            reports.append(PublishReport(*delivery))

    def split_and_retry(table: MaterializedTable, hours: list[int]) -> None:
        row_counts = [count_rows_by_hour()[hour] for hour in hours]
        should_materialize = sum(row_counts) <= _MATERIALIZE_FRACTION * table.n_rows
        source = save(_filter_hour_range(table, hours)) if should_materialize else table
        split_index = _balanced_split_index(row_counts)
        send_batch(source, hours[:split_index])
        send_batch(source, hours[split_index:])
        if should_materialize:
            source.discard()

    if materialized.n_rows:
        send_batch(materialized, sorted(materialized.metrics["hours"]))
    materialized.discard()
    return PublishReport(
        sum(report.n_published for report in reports),
        sum(report.seconds for report in reports),
        n_failed=sum(report.n_failed for report in reports),
    )


def _filter_hour_range(table: MaterializedTable, hours: Sequence[int]) -> DataFrame:
    return table.rows.filter(col("hour").between(hours[0], hours[-1]))


def _balanced_split_index(sizes: Sequence[int]) -> int:
    """Return the index that splits two or more sizes into non-empty halves with closest sums."""
    cumsum = list(accumulate(sizes))
    return min(range(1, len(sizes)), key=lambda i: abs(2 * cumsum[i - 1] - cumsum[-1]))


def produce(
    spark: SparkSession,
    topic: Topic,
    num_messages: int = DEFAULT_NUM_MESSAGES,
    seed: str | None = None,
    log: DeliveryLog | None = None,
) -> PublishReport:
    """Generate and publish ``num_messages`` synthetic events."""
    if (
        isinstance(num_messages, bool)
        or not isinstance(num_messages, int)
        or num_messages < 1
    ):
        raise ValueError(
            f"num_messages must be a positive integer, not {num_messages!r}"
        )
    request = spark.range(1).select(
        col("id").alias("request_id"),
        lit(num_messages).cast("long").alias("num_messages"),
    )
    return _generate_and_send(request, topic, seed, log)


def serve_requests(
    requests: DataFrame,
    topic: Topic,
    seed: str | None = None,
    log: DeliveryLog | None = None,
) -> PublishReport:
    """Generate and publish events for each valid request, skipping invalid requests."""
    return _generate_and_send(parse_requests(requests), topic, seed, log)


def _generate_and_send(
    parsed_requests: DataFrame, topic: Topic, seed: str | None, log: DeliveryLog | None
) -> PublishReport:
    events = require_valid(generate_events(parsed_requests, seed))
    report = send_events(events, topic, REQUEST_HEADERS, log=log)
    logger.info("%s", report)
    return report


def publish_events(
    events: DataFrame, topic: Topic, rejected_path: str, log: DeliveryLog | None = None
) -> PublishReport:
    """Publish valid events and quarantine invalid ones with their violations.

    With a ``log``, failed sends are recorded and publishing continues. Otherwise they are raised.
    """
    valid, invalid = split_events(events)
    n_rejected = _quarantine_rejected(invalid, rejected_path)
    send_report = (
        send_with_split_retry(valid, topic, log) if log else send_events(valid, topic)
    )
    report = replace(send_report, n_rejected=n_rejected)
    logger.info("%s", report)
    return report


def _quarantine_rejected(rejected: DataFrame, path: str) -> int:
    """Append rejected rows in a partition keyed by their checksum, so retries are idempotent."""
    table = Folder(rejected.sparkSession, path)
    stats = Observation()
    checksum = F.sum(xxhash64("*").cast("decimal(20, 0)")).alias("checksum")
    with table.staging() as staged:
        write_parquet(
            rejected.observe(stats, count("*").alias("n_rows"), checksum), staged.path
        )
        staged.publish_as(table / "delivery={n_rows}_{checksum}".format(**stats.get))
    return stats.get["n_rows"]


def read_published(
    spark: SparkSession, topic: Topic, columns: Mapping[str, Column]
) -> DataFrame:
    """Read a topic, returning the given columns followed by the event fields at full precision."""
    messages = topic.read(spark).withColumns(dict(columns))
    return decode_events(messages, carry=list(columns), number_type=PRODUCED_NUMBER)


def generate_requested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the events for the produce requests without publishing them."""
    return generate_events(
        parse_requests(read_table(spark, data_dir, "produce_requests"))
    )


def encode_location_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized key and payload of each valid event without publishing it."""
    valid, _ = split_events(read_table(spark, data_dir, "location_events"))
    return encode_events(valid).select(
        key_text().alias("key"), payload_text().alias("value")
    )


def produce_requested_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all requested events to ``<work_dir>/topic`` and return its decoded messages."""
    output_dir = resolve_work_dir(spark, work_dir)
    topic = FolderTopic(f"{output_dir}/topic")
    log = DeliveryLog(spark, f"{output_dir}/failures")
    serve_requests(read_table(spark, data_dir, "produce_requests"), topic, log=log)
    header_cols = {name: header(name).cast("long") for name in REQUEST_HEADERS}
    return read_published(spark, topic, {**header_cols, "message_key": key_text()})


def publish_location_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish valid events to ``<work_dir>/topic`` and return its decoded messages."""
    output_dir = resolve_work_dir(spark, work_dir)
    topic = FolderTopic(f"{output_dir}/topic", topic_name)
    publish_events(
        read_table(spark, data_dir, "location_events"), topic, f"{output_dir}/rejected"
    )
    extra_cols = {
        "topic": col("topic"),
        "message_key": key_text(),
        "field_names": array_join(json_object_keys(payload_text()), ","),
    }
    return read_published(spark, topic, extra_cols)
