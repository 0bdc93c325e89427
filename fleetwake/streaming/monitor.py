"""Records per-batch performance metrics for a streaming query."""

import queue
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, try_divide
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from fleetwake.sources.parquet import read_parquet, write_parquet
from fleetwake.sources.tables import table_path
from fleetwake.sources.topics import FolderTopic
from fleetwake.sources.workspace import resolve_work_dir
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    StreamSettings,
    claim_output,
    query_name,
    subscribe,
)

SAVE_EVERY_SECONDS = 60

_PROGRESS_SCHEMA = "batch_id bigint, started_at timestamp_ntz, n_rows bigint, duration_ms bigint, write_ms bigint"
_DRAIN_SECONDS = 60


class ProgressRecorder(StreamingQueryListener):
    """Writes one row of metrics per batch for the query with the given settings.

    Use the recorder as a context manager, and start and await the query inside the block. Spark's
    listener thread only queues rows. A background thread flushes them once a minute and on exit.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings, path: str):
        self._session, self._path = spark, path
        self._name = query_name(spark, settings)
        self._interval_seconds = settings.interval_seconds or DEFAULT_INTERVAL_SECONDS
        self._schema = StructType.fromDDL(_PROGRESS_SCHEMA)
        claim_output(spark, replace(settings, output=path))
        self._run_id = None
        self._unsaved = queue.SimpleQueue()
        self._drained = threading.Event()
        self._closing = threading.Event()

    def __enter__(self) -> "ProgressRecorder":
        self._closing.clear()
        pool = ThreadPoolExecutor(1)
        self._saving = pool.submit(self._save_until_closed)
        pool.shutdown(wait=False)
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        # Spark delivers progress events asynchronously, so the last ones may still be pending.
        is_running = any(
            query.name == self._name for query in self._session.streams.active
        )
        is_complete = (
            not self._run_id or is_running or self._drained.wait(_DRAIN_SECONDS)
        )
        self._session.streams.removeListener(self)
        self._closing.set()
        self._saving.result()
        if not is_complete:
            raise TimeoutError(f"Spark did not report the last batches of {self._name}")

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run_id = event.runId
            self._drained.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self._name and "addBatch" in progress.durationMs:
            self._unsaved.put(
                {
                    "batch_id": progress.batchId,
                    "started_at": datetime.fromisoformat(progress.timestamp).replace(
                        tzinfo=None
                    ),
                    "n_rows": progress.numInputRows,
                    "duration_ms": progress.durationMs["triggerExecution"],
                    "write_ms": progress.durationMs["addBatch"],
                }
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._drained.set()

    def report(self, allow_gaps: bool = False) -> DataFrame:
        """Return each batch's row count, duration and throughput.

        ``overran`` flags batches that exceeded the trigger interval. Unless ``allow_gaps`` is set,
        this raises if a batch before the last recorded one is missing, because it ran without a
        recorder or the process was killed before flushing its metrics.
        """
        records = read_parquet(self._session, self._schema, [self._path])
        n_missing = records.agg(
            F.max("batch_id") + 1 - count_distinct("batch_id")
        ).first()[0]
        if n_missing and not allow_gaps:
            raise RuntimeError(
                f"{n_missing} committed batches have no record in {self._path}"
            )
        duration_seconds = col("duration_ms") / 1000
        return records.select(
            "batch_id",
            "started_at",
            "n_rows",
            duration_seconds.alias("seconds"),
            (col("write_ms") / 1000).alias("write_seconds"),
            try_divide("n_rows", duration_seconds).alias("rows_per_second"),
            (duration_seconds > self._interval_seconds).alias("overran"),
        )

    def _save_until_closed(self) -> None:
        is_closed = False
        while not is_closed:
            is_closed = self._closing.wait(SAVE_EVERY_SECONDS)
            if records := [self._unsaved.get() for _ in range(self._unsaved.qsize())]:
                df = self._session.createDataFrame(
                    pa.Table.from_pylist(records), self._schema
                )
                write_parquet(df.coalesce(1), self._path, mode="append")


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the topic and return each batch's row count, duration and throughput."""
    base_dir = resolve_work_dir(spark, work_dir)
    settings = StreamSettings.catch_up(spark, base_dir)
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    with ProgressRecorder(spark, settings, f"{base_dir}/batches") as recorder:
        start_consumer(
            subscribe(spark, topic, settings, max_per_batch), settings
        ).wait()
    return recorder.report()
