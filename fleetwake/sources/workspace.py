"""Persists intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from fleetwake.sources.folders import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must have it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetwake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(work_dir)
        if work_dir
        else f"{get_checkpoint_dir(spark)}/fleetwake-{uuid.uuid4().hex}"
    )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a reliable checkpoint, the faster option for small DataFrames."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a Parquet table and return a DataFrame that reads it.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer
    accurate size statistics, which suits large DataFrames and iterative jobs.
    """
    spark = rows.sparkSession
    path = resolve_work_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    metrics: dict[str, Any]
    _folder: Folder

    def discard(self) -> None:
        """Delete the table's files. Call this only when its rows will not be read again."""
        self._folder.discard()


def save(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Like ``materialize``, but also compute the row count and given metrics in the same pass."""
    spark = rows.sparkSession
    path = resolve_work_dir(spark)
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    rows.observe(
        observation, count("*").alias("n_rows"), *metric_columns
    ).write.parquet(path, compression="zstd")
    metric_values = dict(observation.get)
    saved_df = spark.read.schema(rows.schema).parquet(path)
    return MaterializedTable(
        saved_df, metric_values.pop("n_rows"), metric_values, Folder(spark, path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
