"""Helpers for reading and writing Snappy-compressed Parquet."""

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.session import parallelism
from fleetwake.sources.folders import Folder

_MAX_CONCURRENT_RENAMES = 8

# Spark config for how many partition writers a task keeps open before it falls back to sorting.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or directories, or return an empty DataFrame if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def stream_parquet(
    spark: SparkSession,
    schema: StructType | str,
    path: str,
    **options: str | int | bool,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    if Folder(spark, path).is_file():
        # The file source rejects a file path but accepts a glob that matches only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    # By default, Spark silently skips late files that are over a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.options(**options).parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    is_grouped: bool = False,
) -> None:
    """Write Snappy Parquet, optionally partitioned by the ``partition_by`` columns.

    Rebalancing produces a few large files per partition while still splitting skewed partitions
    across tasks. Set ``is_grouped`` when the rows are read directly from files with the same
    partitioning, to skip both the shuffle and the sort.
    """
    if partition_by and not is_grouped:
        rows = rows.hint("rebalance", *partition_by)
    with _unsorted_writes(rows.sparkSession) if is_grouped else nullcontext():
        rows.write.parquet(
            path, mode=mode, partitionBy=list(partition_by), compression="snappy"
        )


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def export_parquet(
    rows: DataFrame, path: str, made_from: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the written data.

    Existing data stays in place until the write completes, then moves to ``<path>.replaced``.
    Raises ``ValueError`` if ``path`` contains an input file of ``rows`` or ``made_from``.
    """
    spark = rows.sparkSession
    target = Folder(spark, path)
    if target.holds_any(
        [*rows.inputFiles(), *(made_from.inputFiles() if made_from else ())]
    ):
        raise ValueError(f"{path} holds the input, and cannot take the export")
    with target.parent().staging() as staged:
        write_parquet(rows, staged.path)
        staged.publish_over(target, _new_backup_folder(target))
    return read_parquet(spark, rows.schema, [path])


def write_named_files(rows: DataFrame, path: str) -> None:
    """Write one file per ``file_name`` value, publishing it under that name once complete.

    Existing files with the same stem (the name up to the first dot) move to ``<path>.replaced``.
    """
    spark = rows.sparkSession
    output_dir = Folder(spark, path)
    backup_dir = _new_backup_folder(output_dir)
    with output_dir.staging() as staged:
        writer = rows.repartition(parallelism(spark), "file_name").write
        writer.option("maxRecordsPerFile", 0).parquet(
            staged.path, partitionBy="file_name", compression="snappy"
        )
        part_files = staged.glob("file_name=*/part-*")
        names = [
            part_file.partition("/")[0].removeprefix("file_name=")
            for part_file in part_files
        ]
        stems = {name.partition(".")[0] for name in names}
        for name in set(output_dir.names("[^_.]")) - set(names):
            if name.partition(".")[0] in stems:
                (output_dir / name).publish_as(backup_dir / name)

        def publish_file(part_file: str, name: str) -> None:
            (staged / part_file).publish_over(output_dir / name, backup_dir / name)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(publish_file, part_files, names))


def _new_backup_folder(target: Folder) -> Folder:
    return Folder(target.spark, f"{target.path}.replaced/{uuid.uuid4().hex}")


class RowCounter:
    """Counts the rows processed by one action, using an Observation to avoid an extra scan."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("n_rows"))

    @property
    def count(self) -> int:
        """The observed row count. Access only after an action on ``rows`` has completed."""
        return self._observation.get["n_rows"]
