"""Tiered storage: a live table and its long-term archive, both partitioned by write date."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetwake.functions.clock import date_of
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import read_parquet, write_parquet

_TIERS = ("live", "archive")
_PREFIX = "written_date="


class TieredTable:
    """A Parquet table partitioned as ``tier=<live or archive>/written_date=<date>/run=<id>/``.

    Rows are written once and move between tiers by rename, so each is always in exactly one tier.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._folder = Folder(spark, path)
        self._schema = schema

    def dates(self, tier: str) -> set[date]:
        """Return the partition dates in a tier."""
        names = (self._folder / f"tier={tier}").names(_PREFIX)
        return {date.fromisoformat(name.removeprefix(_PREFIX)) for name in names}

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), adding ``tier`` and ``written_date`` columns."""

        def read_tier(tier: str) -> DataFrame:
            selected_dates = (
                self.dates(tier) if dates is None else self.dates(tier) & set(dates)
            )
            paths = [
                f"{self._day(tier, day).path}/run=*" for day in sorted(selected_dates)
            ]
            df = read_parquet(self._folder.spark, self._schema, paths)
            return df.withColumn("tier", lit(tier))

        live_df, archive_df = map(read_tier, _TIERS)
        return live_df.union(archive_df).withColumn(
            "written_date", date_of("written_at")
        )

    def add(self, df: DataFrame, cutoff_date: date) -> None:
        """Append rows to their date's tier. New dates before ``cutoff_date`` go to the archive."""
        run_partition = f"run={uuid.uuid4().hex}"
        tier_by_date = {day: tier for tier in _TIERS for day in self.dates(tier)}
        with self._folder.staging() as staged:
            dated_df = df.select(
                *self._schema.names, date_of("written_at").alias("written_date")
            )
            write_parquet(dated_df, staged.path, ["written_date"])
            for name in staged.names(_PREFIX):
                day = date.fromisoformat(name.removeprefix(_PREFIX))
                tier = tier_by_date.get(
                    day, "live" if day >= cutoff_date else "archive"
                )
                (staged / name).publish_as(self._day(tier, day) / run_partition)

    def archive_before(self, cutoff_date: date) -> None:
        """Move live partitions dated before ``cutoff_date`` to the archive."""
        for day in sorted(day for day in self.dates("live") if day < cutoff_date):
            if not self._day("live", day).publish_as(self._day("archive", day)):
                raise RuntimeError(f"{day} is in both tiers of {self._folder.path}")

    def _day(self, tier: str, day: date) -> Folder:
        return self._folder / f"tier={tier}/{_PREFIX}{day.isoformat()}"
