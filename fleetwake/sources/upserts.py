"""A keyed table maintained by streaming upserts."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from fleetwake.functions.clock import date_of
from fleetwake.functions.columns import ColumnOrName
from fleetwake.operators.keys import join_null_safe
from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import read_parquet, write_parquet

_METADATA_FIELDS = [
    StructField("_batch_id", LongType()),
    StructField("_deleted", BooleanType()),
]
_PARTITION_COLUMN = "days"
# Sentinel epoch day beyond any real date, used for periods with no start or no end.
_OPEN_END_DAY = 9_999_999


class UpsertTable:
    """A merge-on-read Parquet table that returns the latest row for each key.

    Each batch writes only its changed rows, to ``<batch id>-changes``. Once ``snapshot_every``
    change sets accumulate, they are compacted into ``<batch id>-snapshot``, which becomes the base
    for later reads. Replaying a batch is idempotent.

    ``period`` names the start and end columns of the time range in which new data can affect a
    row; null means unbounded. If set, rows are partitioned as ``days=<first>_<last>``. Each
    partition has its own changes and snapshots, and a batch never reads or compacts unrelated ones.

    Directories written by this instance are deleted once two newer snapshots exist. This limits
    storage growth in long-running streams while giving in-flight reads time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_columns: Sequence[str],
        snapshot_every: int = 32,
        period: tuple[str, str] | None = None,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = [*key_columns, _PARTITION_COLUMN]
        self._snapshot_every = snapshot_every
        self._is_shelved = period is not None
        self._shelf = _day_range_partition(*period) if period else lit("")
        self._written_here: dict[str, list[str]] = defaultdict(list)

    def read(
        self, before: int | None = None, days: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current table state, or the state before the given batch ID.

        If ``days`` (epoch days) is given, read only the partitions that cover at least one of them.
        """
        active_paths = self._live_folders(self._shelves(days), before)
        return self._merged(active_paths.values()).select(*self._schema.names)

    def read_near(
        self, df: DataFrame, start: ColumnOrName, end: ColumnOrName, before: int
    ) -> DataFrame:
        """Read a superset of the rows, before a batch, whose period shares a day with ``df``."""
        if before == 0:
            return self.read(before, days=[])
        days = explode(sequence(_day_number(start), _day_number(end))).alias("day")
        return self.read(before, df.select(days).agg(collect_set("day")).first()[0])

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, matching on key and period. Keys must be unique within ``df``."""
        self._write(df.withColumn("_deleted", lit(False)), batch_id)

    def exchange(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        if batch_id == 0:
            self.upsert(new_df, batch_id)
            return

        def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
            row_struct = struct(*self._schema.names).alias(alias)
            return df.withColumn(_PARTITION_COLUMN, self._shelf).select(
                *self._keys, row_struct
            )

        combined_df = to_keyed_struct(old_df, "old").unionByName(
            to_keyed_struct(new_df, "new"), allowMissingColumns=True
        )
        paired_df = combined_df.groupBy(*self._keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        changes_df = paired_df.filter(~col("old").eqNullSafe(col("new"))).select(
            coalesce("new", "old").alias("row"), isnull("new").alias("_deleted")
        )
        self._write(changes_df.select("row.*", "_deleted"), batch_id)

    def _write(self, changes_df: DataFrame, batch_id: int) -> None:
        batch_df = changes_df.select(
            *self._schema.names,
            lit(batch_id).cast("long").alias("_batch_id"),
            "_deleted",
        )
        # Write replayed batches too: Spark commits streaming state only when the batch is consumed.
        affected_partitions = self._publish(batch_df, f"{batch_id:012d}-changes")
        active_paths = (
            self._live_folders(affected_partitions, batch_id + 1) if batch_id else {}
        )
        to_compact = {
            partition: paths
            for partition, paths in active_paths.items()
            if len(paths) > self._snapshot_every
        }
        if to_compact:
            # Keep this batch's tombstones so that a fully deleted partition still gets a snapshot.
            snapshot_df = self._merged(
                to_compact.values(), keep_deleted=col("_batch_id") == batch_id
            )
            self._publish(
                snapshot_df.drop(_PARTITION_COLUMN), f"{batch_id:012d}-snapshot"
            )
        for partition, paths in to_compact.items():
            written_paths = self._written_here[partition]
            while written_paths and written_paths[0] < paths[0]:
                (self._folder / written_paths.pop(0)).discard()

    def _publish(self, df: DataFrame, dir_name: str) -> list[str]:
        """Write each partition's rows to its ``dir_name`` directory and return the partitions."""
        with self._folder.staging() as staged:
            if self._is_shelved:
                write_parquet(
                    df.withColumn(_PARTITION_COLUMN, self._shelf),
                    staged.path,
                    [_PARTITION_COLUMN],
                )
                partitions = [
                    f"{partition}/" for partition in staged.names(_PARTITION_COLUMN)
                ]
            else:
                write_parquet(df, staged.path)
                partitions = [""]
            for partition in partitions:
                if (staged / partition).publish_as(
                    self._folder / (partition + dir_name)
                ):
                    self._written_here[partition].append(partition + dir_name)
        return partitions

    def _shelves(self, days: Iterable[int] | None) -> list[str]:
        if not self._is_shelved:
            return [""]
        if days is None:
            return [f"{_PARTITION_COLUMN}=*/"]
        days = sorted(days)

        def covers_any_day(partition: str) -> bool:
            first_day, last_day = map(
                int, partition.removeprefix(f"{_PARTITION_COLUMN}=").split("_")
            )
            return bisect_left(days, first_day) < bisect_left(days, last_day + 1)

        return [
            f"{partition}/"
            for partition in self._folder.names(_PARTITION_COLUMN)
            if covers_any_day(partition)
        ]

    def _live_folders(
        self, partitions: Iterable[str], before: int | None
    ) -> dict[str, list[str]]:
        """Map each partition to the paths of its latest snapshot and subsequent change sets."""
        active_paths = defaultdict(list)
        for path in (
            path
            for partition in partitions
            for path in self._folder.glob(f"{partition}[0-9]*")
        ):
            dir_name = path.rpartition("/")[2]
            partition, (batch_id, kind) = path.removesuffix(dir_name), dir_name.split(
                "-"
            )
            if before is None or int(batch_id) < before:
                active_paths[partition] = (
                    [path] if kind == "snapshot" else [*active_paths[partition], path]
                )
        return active_paths

    def _merged(
        self,
        partition_paths: Collection[list[str]],
        keep_deleted: Column | bool = False,
    ) -> DataFrame:
        """Apply later changes to each partition's base data. Only the changes are deduplicated."""
        base_df = self._read_folders([paths[0] for paths in partition_paths])
        changes_df = self._read_folders(
            [path for paths in partition_paths for path in paths[1:]]
        )
        key_window = Window.partitionBy(*self._keys).orderBy(desc("_batch_id"))
        ranked_df = changes_df.withColumn("_age", row_number().over(key_window))
        latest_df = ranked_df.filter(col("_age") == 1).drop("_age")
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self._keys), self._keys, "anti"
        )
        return unchanged_df.unionByName(latest_df).filter(
            ~col("_deleted") | keep_deleted
        )

    def _read_folders(self, relative_paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema, *_METADATA_FIELDS])
        paths = [
            (self._folder / relative_path).path for relative_path in relative_paths
        ]
        return read_parquet(self._folder.spark, schema, paths).withColumn(
            _PARTITION_COLUMN, self._shelf
        )


def _day_number(timestamp: ColumnOrName) -> Column:
    return unix_date(date_of(timestamp))


def _day_range_partition(start: str, end: str) -> Column:
    """Align a period's day range to buckets sized by its length, to limit the partition count."""
    first_day = _day_number(start)
    last_day = _day_number(end)
    bucket_size = F.pow(
        4, floor(log(4.0, greatest(last_day - first_day, lit(1))))
    ).cast("int")
    lower_bound = when(last_day.isNotNull(), first_day - pmod(first_day, bucket_size))
    upper_bound = last_day - pmod(last_day, bucket_size) + bucket_size - 1
    return concat_ws(
        "_",
        coalesce(lower_bound, lit(-_OPEN_END_DAY)),
        coalesce(upper_bound, lit(_OPEN_END_DAY)),
    )
