"""Append-only tables written by streaming micro-batches.

Writes are idempotent: the output path is derived from the batch ID, so replaying a batch after a
crash adds no duplicates.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetwake.functions.clock import parse_path_timestamp
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import RowCounter, empty_dataframe, write_parquet

_BATCH_ID = StructField("batch_id", LongType())


class BatchTable:
    """A Parquet table partitioned as ``batch_id=<id>/written_at=<yyyyMMdd_HHmmss>/``.

    Each batch is computed at full parallelism, then repartitioned into ``files_per_batch`` files.
    If that is None, each task writes its own file and there is no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        files_per_batch: int | None = None,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._files_per_batch = files_per_batch

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the table contains the batch."""
        return not (self._folder / f"batch_id={batch_id}").is_empty()

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Append a batch and return its row count. An empty batch creates no partition.

        The rows are computed, written and counted in a single pass.
        """
        df = df.select(*self._schema.names)
        if self._files_per_batch:
            df = df.repartition(self._files_per_batch)
        counter = RowCounter(df)
        with self._folder.staging() as staged:
            write_parquet(
                counter.rows,
                f"{staged.path}/written_at={datetime.now(UTC):%Y%m%d_%H%M%S}",
            )
            if counter.count:
                staged.publish_as(self._folder / f"batch_id={batch_id}")
        return counter.count

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` and ``written_at`` partition columns."""
        spark = self._folder.spark
        schema = StructType(
            [*self._schema, _BATCH_ID, StructField("written_at", StringType())]
        )
        if self._folder.is_empty():
            df = empty_dataframe(spark, schema)
        else:
            df = spark.read.schema(schema).parquet(self._folder.path)
        return df.withColumn("written_at", parse_path_timestamp("written_at"))


class DatedTable:
    """A Parquet table partitioned as ``<date column>=<date>/batch_id=<id>/`` for reads by date."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._date_column = date_column
        self._prefix = f"{date_column}="

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping partitions that already contain it. Dates must be non-null."""
        with self._folder.staging() as staged:
            write_parquet(
                df.select(*self._schema.names), staged.path, [self._date_column]
            )
            for partition in staged.names(self._prefix):
                (staged / partition).publish_as(
                    self._folder / partition / f"batch_id={batch_id}"
                )

    def dates(self) -> list[date]:
        """List the partition dates from directory names, without reading any data."""
        names = self._folder.names(self._prefix)
        return [date.fromisoformat(name.removeprefix(self._prefix)) for name in names]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), without listing files in other partitions."""
        spark = self._folder.spark
        selected_dates = (
            self.dates() if dates is None else sorted(set(self.dates()) & set(dates))
        )
        if not selected_dates:
            return empty_dataframe(spark, self._schema)
        paths = [
            f"{self._folder.path}/{self._prefix}{day.isoformat()}"
            for day in selected_dates
        ]
        reader = spark.read.schema(StructType([*self._schema, _BATCH_ID]))
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        return df.select(*self._schema.names)
