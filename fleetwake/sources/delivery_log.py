"""The producer's log of the delivery status of each message."""

import uuid
from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetwake.functions.clock import utc_now
from fleetwake.schema import EVENT_FIELDS
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import RowCounter, read_parquet, write_parquet
from fleetwake.sources.tables import TABLE_SCHEMAS, table_path

_REPORTS = "delivery_reports"
_EVENTS = "location_events"


class DeliveryLog:
    """A directory with the tables ``delivery_reports`` and, for failed sends, ``location_events``.

    It can be passed directly to ``retry_failed_deliveries`` as the data directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def record(self, events_df: DataFrame, error: Exception | None = None) -> int:
        """Write a delivery report for each event in a send and return the event count.

        Spark's connector does not return record metadata, so partition and offset are null.
        """
        if error:
            self._append(_EVENTS, events_df.select(*EVENT_FIELDS))
        error_message = (
            error and f"{type(error).__name__}: {error}".strip().splitlines()[0]
        )
        reports_df = events_df.select(
            col("id").alias("event_id"),
            utc_now().alias("reported_at"),
            lit(None).cast("int").alias("partition"),
            lit(None).cast("long").alias("offset"),
            lit(error_message).cast("string").alias("error"),
        )
        return self._append(_REPORTS, reports_df)

    def sends(self) -> set[str]:
        """Return the directory names of all sends recorded so far."""
        return set(self._table(_REPORTS).names("[^_.]"))

    def reports(self, after: Set[str] = frozenset()) -> DataFrame:
        """Read the delivery reports written so far.

        Pass an earlier result of ``sends`` as ``after`` to read only the reports added since.
        """
        if not after:
            return self._read(_REPORTS)
        paths = [(self._table(_REPORTS) / name).path for name in self.sends() - after]
        return read_parquet(self._spark, TABLE_SCHEMAS[_REPORTS], paths)

    def failed_events(self) -> DataFrame:
        """Read the events of all failed sends recorded so far."""
        return self._read(_EVENTS)

    def _append(self, table_name: str, df: DataFrame) -> int:
        table_dir = self._table(table_name)
        counter = RowCounter(df)
        with table_dir.staging() as staged:
            write_parquet(counter.rows, staged.path)
            if counter.count:
                staged.publish_as(table_dir / f"send={uuid.uuid4()}")
        return counter.count

    def _read(self, table_name: str) -> DataFrame:
        (self._table(table_name) / "_table").touch()
        reader = self._spark.read.schema(TABLE_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._table(table_name).path)

    def _table(self, table_name: str) -> Folder:
        return Folder(self._spark, table_path(self._path, table_name))
