"""Streaming consumer that ingests every topic message into a Parquet table as a typed row."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwake.operators.codec import ADDABLE_TYPES, EMPTY_SCHEMA, decode_events
from fleetwake.plans.topic.progress import get_committed_offsets
from fleetwake.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from fleetwake.sources.batches import BatchTable
from fleetwake.sources.evolution import evolve_schema
from fleetwake.sources.tables import read_table, table_path
from fleetwake.sources.topics import FolderTopic, Topic, stream_messages
from fleetwake.streaming.runner import (
    StreamJob,
    StreamSettings,
    claim_output,
    start_foreach_batch,
    subscribe,
)

logger = logging.getLogger(__name__)

# Callback invoked after each write with the batch id and the row count per destination.
BatchReporter = Callable[[int, Mapping[str, int]], None]

# Columns added automatically by the parser or the output table.
_RESERVED_NAMES = ("batch_id", "written_at", "file_name", "malformed", "wrong_type")
# Errors raised when a query is stopped mid-write. They do not indicate a bad batch or table.
_SHUTDOWN_ERROR_PATTERN = re.compile(
    r"SPARK_JOB_CANCELLED|Interrupted(IO)?Exception|ClosedByInterruptException"
)


def log_batch(batch_id: int, counts: Mapping[str, int]) -> None:
    """Log a batch's row count per destination."""
    summary = ", ".join(
        f"{n_rows} rows to {destination}" for destination, n_rows in counts.items()
    )
    logger.info("batch %d: %s", batch_id, summary)


@dataclass(frozen=True)
class MicroBatchWriter:
    """Writes each micro-batch to a table.

    If the write fails, the batch is quarantined and the stream continues. If there is no
    quarantine table, or that write also fails, the stream stops and replays the batch on restart.
    """

    table: BatchTable
    quarantine: BatchTable | None = None
    report: BatchReporter = log_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.report(batch_id, self._write(batch, batch_id))

    def _write(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        # Keep replays idempotent: a batch stays in the destination it was first written to.
        if self.quarantine and self.quarantine.has_batch(batch_id):
            return {"quarantine": batch.count()}
        try:
            return {"table": self.table.append(batch, batch_id)}
        except Exception as error:
            if _SHUTDOWN_ERROR_PATTERN.search(str(error)):
                raise
            logger.exception("batch %d: writing to the table failed", batch_id)
            if not self.quarantine or self.table.has_batch(batch_id):
                raise
        return {"quarantine": self.quarantine.append(batch, batch_id)}


def start_consumer(
    messages: DataFrame,
    settings: StreamSettings,
    *,
    carry: Sequence[str] = (),
    quarantine: str | None = None,
    added_fields: str = "",
    report: BatchReporter = log_batch,
) -> StreamJob:
    """Parse a message stream and write one row per message exactly once, even if malformed.

    ``carry`` lists message columns to pass through to the output, such as ``partition`` and
    ``offset``. ``quarantine`` is a directory for batches that cannot be written to the output.

    ``added_fields`` declares extra payload fields as DDL, such as ``"accuracy float"``. They may
    change between runs: existing files are not rewritten, and their missing columns read as null.
    """
    spark = messages.sparkSession
    events = decode_events(
        messages, carry=carry, added=_parse_added_schema(added_fields, carry)
    )
    claim_output(spark, settings)
    evolved_table = BatchTable(
        spark, settings.output, evolve_schema(spark, settings.output, events.schema)
    )
    table = BatchTable(spark, settings.output, events.schema, settings.files_per_batch)
    quarantine_table = None
    if quarantine:
        claim_output(spark, replace(settings, output=quarantine))
        quarantine_table = BatchTable(spark, quarantine, events.schema)
    query = start_foreach_batch(
        "events", events, MicroBatchWriter(table, quarantine_table, report), settings
    )
    return StreamJob(query, evolved_table.read)


def _parse_added_schema(ddl: str, carry: Sequence[str]) -> StructType:
    added_schema = StructType.fromDDL(ddl) if ddl else EMPTY_SCHEMA
    used_names = [*EVENT_FIELDS, *carry, *_RESERVED_NAMES]
    for field in added_schema:
        if field.name.lower() in used_names or not field.name.isidentifier():
            raise ValueError(f"an added field cannot be called {field.name}")
        if field.dataType.simpleString() not in ADDABLE_TYPES:
            raise ValueError(f"{field.name} must be one of {', '.join(ADDABLE_TYPES)}")
        used_names.append(field.name.lower())
    return added_schema


def consume_from_committed_offsets(
    topic: Topic, batches: DataFrame, settings: StreamSettings
) -> DataFrame:
    """Resume from a previous consumer's committed offsets, ingest the backlog and stop.

    The source starts reading directly at those offsets. Returns the output table. Calling this
    again with the same settings ingests only the messages that have arrived since.
    """
    offsets = get_committed_offsets(batches)
    messages = subscribe(batches.sparkSession, topic, settings, positions=offsets)
    job = start_consumer(
        messages,
        replace(settings, interval_seconds=None),
        carry=MESSAGE_POSITION_COLUMNS,
    )
    try:
        events = job.wait()
    except Exception:
        logger.exception("consuming into %s failed", settings.output)
        raise
    logger.info("consuming into %s is complete", settings.output)
    return events


def ingest_topic_to_parquet(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the whole topic into a Parquet table and return its events."""
    settings = StreamSettings.catch_up(spark, work_dir)
    return (
        start_consumer(stream_messages(spark, data_dir), settings)
        .wait()
        .select(*EVENT_FIELDS)
    )


def ingest_on_request(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest and return the messages not yet committed according to ``consumer_batches``."""
    events = consume_from_committed_offsets(
        FolderTopic(table_path(data_dir, "topic_messages")),
        read_table(spark, data_dir, "consumer_batches"),
        StreamSettings.catch_up(spark, work_dir),
    )
    return events.select(*MESSAGE_POSITION_COLUMNS, *EVENT_FIELDS)
