"""Applies the topic's tombstones to a stored table, rewriting only the affected partitions."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetwake.operators.codec import key_text
from fleetwake.operators.joins import lookup_join, materialize_with_size
from fleetwake.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import RowCounter, read_parquet, write_parquet
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import resolve_work_dir

logger = logging.getLogger(__name__)

N_BUCKETS = 32


@dataclass(frozen=True)
class ErasureReport:
    """Erasure metrics. ``left_to_delete`` is the directory that still holds erased rows, if any."""

    n_deleted_keys: int
    n_erased_rows: int
    left_to_delete: str | None


class ErasableTable:
    """A hash-partitioned Parquet table laid out as ``part=<id hash>/generation=<n>/``.

    All copies of an event share a partition, whose highest generation is current. A partition is
    replaced by a single rename before its old generation is retired, so an interrupted erasure
    loses no data and is completed by the next one.

    Generations written by this instance are deleted when retired. The library never deletes other
    data, so generations from earlier runs are moved to ``<path>.erased`` instead.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._folder = Folder(spark, path)
        self._outside = Folder(spark, f"{path}.erased")
        self._schema = schema
        self._written_here: set[str] = set()

    def create(self, df: DataFrame, n_parts: int = N_BUCKETS) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self._folder.is_empty():
            return
        # Rows with a null id are never erased, so distribute them by a hash of the whole row.
        hashed = when(isnull("id"), xxhash64("*")).otherwise(xxhash64("id"))
        bucketed = df.withColumns(
            {"part": pmod(hashed, lit(n_parts)), "generation": lit(0)}
        )
        with self._folder.parent().staging() as staged:
            write_parquet(bucketed, staged.path, ["part", "generation"])
            if not staged.publish_as(self._folder):
                raise FileExistsError(self._folder.path)
        self._written_here.update(self._folder.glob("part=*/generation=*"))

    def read(self) -> DataFrame:
        """Read the current generation of every partition."""
        return self._read_parts(self._generations().items()).drop("part")

    def erase(self, ids: DataFrame) -> ErasureReport:
        """Erase every row whose ``id`` is in ``ids``, which must be deduplicated."""
        key_counter = RowCounter(ids)
        deletes = materialize_with_size(key_counter.rows)
        current = self._generations()
        matches = lookup_join(
            self._read_parts(current.items()), deletes, ["id"], "semi", EVENT_FIELDS
        )
        match_counts = dict(matches.groupBy("part").count().collect())
        if match_counts:
            affected_parts = self._read_parts(
                (part, current[part]) for part in match_counts
            )
            with self._folder.staging() as staged:
                remaining = lookup_join(
                    affected_parts, deletes, ["id"], "anti", EVENT_FIELDS
                )
                # A broadcast join does not shuffle, so rows stay grouped by partition as stored.
                write_parquet(
                    remaining, staged.path, ["part"], is_grouped=deletes.is_small
                )
                for part in match_counts:
                    rewritten, path = staged / f"part={part}", _path(
                        part, current[part] + 1
                    )
                    (rewritten / "_SUCCESS").touch()
                    if not rewritten.publish_as(self._folder / path):
                        raise RuntimeError(
                            f"another job rewrote {self._folder.path} meanwhile"
                        )
                    self._written_here.add(path)
        self._retire_old_generations()
        cleanup_path = None if self._outside.is_empty() else self._outside.path
        return ErasureReport(
            key_counter.count, sum(match_counts.values()), cleanup_path
        )

    def _retire_old_generations(self) -> None:
        paths = set(self._folder.glob("part=*/generation=*"))
        for path in paths - {_path(*latest) for latest in self._generations().items()}:
            if path in self._written_here:
                (self._folder / path).discard()
            elif not (self._folder / path).publish_as(self._outside / path):
                raise FileExistsError((self._outside / path).path)

    def _generations(self) -> dict[int, int]:
        paths = (path.split("/") for path in self._folder.glob("part=*/generation=*"))
        return dict(
            sorted([int(name.partition("=")[2]) for name in path] for path in paths)
        )

    def _read_parts(self, generations: Iterable[tuple[int, int]]) -> DataFrame:
        paths = [(self._folder / _path(*generation)).path for generation in generations]
        return read_parquet(self._folder.spark, self._schema, paths).withColumn(
            "part", _bucket_from_file_path()
        )


def _path(part: int, generation: int) -> str:
    return f"part={part}/generation={generation}"


def _bucket_from_file_path() -> Column:
    return regexp_extract("_metadata.file_path", r"/part=(\d+)/[^/]+/[^/]+$", 1).cast(
        "int"
    )


def deleted_ids(messages: DataFrame) -> DataFrame:
    """Return the keys whose latest message across all partitions is a tombstone (null value)."""
    # The aggregation sorts its input, so reduce the payload to a tombstone flag first.
    change = struct(
        "timestamp", *MESSAGE_POSITION_COLUMNS, isnull("value").alias("deletes")
    )
    changes = messages.filter(isnotnull("key")).select(
        key_text().alias("id"), change.alias("mark")
    )
    keys = changes.groupBy("id").agg(F.max("mark")["deletes"].alias("is_deleted"))
    return keys.filter("is_deleted").select("id")


def erase_deleted_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase tombstoned events from ``<work_dir>/events``, initialized from the stored table."""
    stored = read_table(spark, data_dir, "stored_locations")
    target = ErasableTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/events", stored.schema
    )
    target.create(stored)
    report = target.erase(deleted_ids(read_table(spark, data_dir, "topic_messages")))
    logger.info(
        "%d deleted keys erased %d rows", report.n_deleted_keys, report.n_erased_rows
    )
    if report.left_to_delete:
        logger.warning(
            "delete %s to be rid of the erased rows for good", report.left_to_delete
        )
    return target.read()
