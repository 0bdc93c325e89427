"""An incremental suffix index, built batch by batch from levels that double in size.

Each level is a sparse suffix array: the suffixes that start at anchors, sorted by their first
``depth`` bytes. Anchors are content-defined (see ``kernels.suffixes``), so all occurrences of a
substring of ``min_bytes`` bytes contain an indexed suffix at the same offset. No match is missed,
even though only about ``2 / (min_bytes - depth)`` of all suffixes are stored.

Levels are identically bucketed Spark tables. A batch is shuffled once, when its array is built;
matching it against a level and merging two levels are shuffle-free sort-merge joins. With the
logarithmic method (Bentley and Saxe, 1980), ``n`` batches need about ``log2(n)`` levels, and each
suffix is rewritten about ``log2(n)`` times.
"""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from fleetwake.llm.frames import document_key, union_all, utf8_bytes
from fleetwake.llm.kernels import suffixes
from fleetwake.session import parallelism
from fleetwake.sources.folders import Folder
from fleetwake.sources.workspace import save, resolve_work_dir

MIN_BYTES = 200
SORT_DEPTH = 32
SPAN_SCHEMA = "doc struct<doc_id: long, hash: long>, start int, stop int"


@dataclass(frozen=True)
class _Level:
    table: str
    folder: Folder
    n_batches: int
    is_own: bool = True


class SuffixIndex:
    """Finds candidate regions for long duplicate substrings as document batches are added.

    Use as a context manager: levels are tables in the session catalog, stored under ``home`` or
    the shared work directory by default, and are dropped on exit. DataFrames returned by ``add``
    remain readable. Use ``suffix_store`` to persist an index across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_bytes: int = MIN_BYTES,
        depth: int = SORT_DEPTH,
        n_buckets: int | None = None,
        home: Folder | None = None,
    ):
        if not suffixes.HASHED_BYTES <= depth <= min_bytes <= suffixes.MAX_WINDOW_BYTES:
            raise ValueError(
                f"need {suffixes.HASHED_BYTES} <= depth <= min_bytes <= {suffixes.MAX_WINDOW_BYTES}"
            )
        self.spark = spark
        self.min_bytes = min_bytes
        self.depth = depth
        self._n_buckets = n_buckets or parallelism(spark)
        self._home = home
        self._levels: list[_Level] = []

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *_) -> None:
        while self._levels:
            self._drop(self._levels.pop())

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.n_batches for level in self._levels]

    def attach(self, folder: Folder, n_batches: int) -> None:
        """Register a level detached from an index with the same settings as the newest level."""
        table = _generate_table_name()
        self.spark.sql(
            f"CREATE TABLE {table} (prefix binary, place struct<{SPAN_SCHEMA}>, is_first boolean)"
            " USING parquet CLUSTERED BY (prefix) SORTED BY (prefix)"
            f" INTO {self._n_buckets} BUCKETS LOCATION :path",
            {"path": folder.qualified()},
        )
        self._levels.append(_Level(table, folder, n_batches, is_own=False))

    def detach(self) -> list[tuple[Folder, int]]:
        """Exclude level files from cleanup and return each level's folder and batch count."""
        self._levels = [replace(level, is_own=False) for level in self._levels]
        return [(level.folder, level.n_batches) for level in self._levels]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return candidate regions ``(doc, start, stop)`` across all batches.

        Every substring of ``min_bytes`` bytes that has been added twice is fully contained in a
        region returned by this call or an earlier one. Equal-sized levels are merged before
        indexing rather than after, to avoid an unnecessary merge after the last batch.
        """
        while len(self._levels) > 1 and self.level_sizes[-1] == self.level_sizes[-2]:
            self._merge_newest()
        min_bytes, depth = self.min_bytes, self.depth
        texts = docs.select(
            document_key().alias("doc"), utf8_bytes("text").alias("text")
        )
        sampled = save(
            texts.mapInArrow(
                lambda batches: suffixes.sample_suffixes(batches, min_bytes, depth),
                f"{SPAN_SCHEMA}, prefix binary",
            )
        )
        entries = sampled.rows.select(
            "prefix", struct("doc", "start", "stop").alias("place")
        )
        self._levels.append(
            self._write(self._sorted(entries.filter(isnotnull("prefix"))), 1)
        )
        *older_levels, new_level = self._levels
        matches = [
            entries.filter(isnull("prefix")).select("place"),
            self.spark.table(new_level.table).filter("is_repeated").select("place"),
            *(self._scan(new_level, level) for level in older_levels),
        ]
        regions = save(union_all(matches).select("place.*")).rows
        sampled.discard()
        return regions

    def _sorted(self, entries: DataFrame) -> DataFrame:
        """Build a batch's suffix array, flagging duplicates and the first entry per prefix."""
        prefix_window = Window.partitionBy("prefix").orderBy("prefix")
        is_first = isnull(lag("prefix").over(prefix_window))
        is_last = isnull(lead("prefix").over(prefix_window))
        return entries.repartition(self._n_buckets, "prefix").withColumns(
            {"is_first": is_first, "is_repeated": ~(is_first & is_last)}
        )

    def _scan(self, newer: _Level, older: _Level) -> DataFrame:
        joined = self._zipped(newer, older, "inner")
        return joined.select(explode(array("newer", "older")).alias("place"))

    def _merge_newest(self) -> None:
        """Merge the two newest levels into one entry per prefix; the rest were already reported."""
        older, newer = self._levels[-2:]
        merged = self._zipped(newer, older, "full").select(
            "prefix",
            coalesce("older", "newer").alias("place"),
            lit(True).alias("is_first"),
        )
        self._levels[-2:] = [self._write(merged, older.n_batches + newer.n_batches)]
        self._drop(older)
        self._drop(newer)

    def _zipped(self, newer: _Level, older: _Level, how: str) -> DataFrame:
        def read_distinct_entries(level: _Level, alias: str) -> DataFrame:
            entries = self.spark.table(level.table).filter("is_first")
            return entries.select("prefix", col("place").alias(alias)).hint("merge")

        return read_distinct_entries(newer, "newer").join(
            read_distinct_entries(older, "older"), "prefix", how
        )

    def _write(self, entries: DataFrame, n_batches: int) -> _Level:
        table = _generate_table_name()
        path = (
            (self._home / table).qualified()
            if self._home
            else resolve_work_dir(self.spark)
        )
        writer = entries.write.bucketBy(self._n_buckets, "prefix").sortBy("prefix")
        writer.saveAsTable(table, format="parquet", path=path, compression="zstd")
        return _Level(table, Folder(self.spark, path), n_batches)

    def _drop(self, level: _Level) -> None:
        self.spark.sql(f"DROP TABLE {level.table}")
        if level.is_own:
            level.folder.discard()


def _generate_table_name() -> str:
    return f"suffix_level_{uuid.uuid4().hex}"
