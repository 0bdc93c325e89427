"""Helpers for starting checkpointed streaming queries."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetwake.sources.folders import Folder
from fleetwake.sources.topics import PartitionOffsets, Topic
from fleetwake.sources.workspace import resolve_work_dir

DEFAULT_INTERVAL_SECONDS = 5.0

BatchHandler = Callable[[DataFrame, int], None]

# Prefixes of the empty marker files that record a directory's owning stream and query kind.
_OWNER_MARKER_PREFIX = "_owner-"
_KIND_MARKER_PREFIX = "_kind-"
# State is never evicted, so store it on disk and checkpoint changelogs instead of full snapshots.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Serialize query startup, since it temporarily sets these defaults on the shared session.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Output path, checkpoint location (``progress``) and trigger interval for a stream.

    With ``interval_seconds=None``, the query processes the input available at startup and stops.
    Input deleted after batch planning is skipped unless ``fail_on_data_loss`` is set.
    ``files_per_batch`` is the number of output files per batch of events, regardless of batch
    size; None writes one file per task.
    """

    output: str
    progress: str
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS
    fail_on_data_loss: bool = False
    files_per_batch: int | None = 1

    @classmethod
    def catch_up(
        cls, spark: SparkSession, work_dir: str | None = None
    ) -> "StreamSettings":
        """Create settings for a bounded run, with ``output`` and ``progress`` in a work directory.

        The entire backlog is processed as one batch, so each task writes its own file.
        """
        base_dir = resolve_work_dir(spark, work_dir)
        output_dir = f"{base_dir}/output"
        checkpoint_dir = f"{base_dir}/progress"
        return cls(
            output_dir, checkpoint_dir, interval_seconds=None, files_per_batch=None
        )


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output, or raise if it failed."""
        self.query.awaitTermination()
        return self.read()

    def drain(self) -> DataFrame:
        """Process all available input, stop the query, and return its output.

        For a topic that is never idle, use ``query.stop()``, which is equally safe.
        """
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.read()


def subscribe(
    spark: SparkSession,
    topic: Topic,
    settings: StreamSettings,
    max_per_batch: int | None = None,
    positions: PartitionOffsets | None = None,
) -> DataFrame:
    """Return a streaming DataFrame of the topic's messages using the given settings."""
    return topic.stream(spark, settings.fail_on_data_loss, max_per_batch, positions)


def claim_output(spark: SparkSession, settings: StreamSettings) -> str:
    """Bind the output directory to the checkpoint directory and return their shared owner ID.

    Batch IDs restart at 0 for every new checkpoint, so another stream's batches would be mistaken
    for replays. An output directory that already has a different owner is therefore rejected.
    """
    output_dir = Folder(spark, settings.output)
    checkpoint_dir = Folder(spark, settings.progress)
    owner_markers = checkpoint_dir.names(_OWNER_MARKER_PREFIX)
    if not output_dir.is_empty() and (
        not owner_markers or output_dir.names(_OWNER_MARKER_PREFIX) != owner_markers
    ):
        raise ValueError(
            f"{output_dir.path} was not written with the progress in {checkpoint_dir.path}"
        )
    marker = (
        owner_markers[0]
        if owner_markers
        else f"{_OWNER_MARKER_PREFIX}{uuid.uuid4().hex}"
    )
    (checkpoint_dir / marker).touch()
    (output_dir / marker).touch()
    return marker.removeprefix(_OWNER_MARKER_PREFIX)


def start_writer(
    kind: str, spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    """Start a writer with the configured trigger, rejecting a checkpoint of another ``kind``."""
    checkpoint_dir = Folder(spark, settings.progress)
    for marker in checkpoint_dir.names(_KIND_MARKER_PREFIX):
        if marker != _KIND_MARKER_PREFIX + kind:
            raise ValueError(
                f"{checkpoint_dir.path} is for {marker.removeprefix(_KIND_MARKER_PREFIX)}, not for {kind}"
            )
    writer = writer.queryName(query_name(spark, settings))
    (checkpoint_dir / (_KIND_MARKER_PREFIX + kind)).touch()
    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{settings.interval_seconds:.3f} seconds"
        )
    with _START_LOCK, _session_defaults(spark, _STATE_DEFAULTS):
        return writer.option("checkpointLocation", settings.progress).start()


def start_foreach_batch(
    kind: str,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch. A batch is replayed unless the call succeeds."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if settings.fail_on_data_loss:
            _require_planned_files(spark, settings.progress, batch_id)
        batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_writer(kind, spark, writer, settings)


def query_name(spark: SparkSession, settings: StreamSettings) -> str:
    """Return the query name for these settings. Spark allows only one active query per name."""
    return f"fleetwake_{claim_output(spark, settings)}"


def _require_planned_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> None:
    """Raise if a file planned for the batch is missing. Spark's file source would only warn."""
    sources_dir = Folder(spark, checkpoint_dir) / "sources"
    logs = [
        sources_dir / source / f"{batch_id}{suffix}"
        for source in sources_dir.names()
        for suffix in ("", ".compact")
    ]
    entries = spark.read.schema("path string, batchId long").json(
        [log.path for log in logs if log.is_file()]
    )
    for entry in entries.filter(entries.batchId == batch_id).toLocalIterator():
        if not Folder(spark, unquote(entry.path)).is_file():
            raise FileNotFoundError(f"batch {batch_id} has lost its input {entry.path}")


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset options. A query keeps the config it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
