"""A persistent suffix index for matching new crawls without reindexing earlier ones.

Each batch is committed by renaming a staging folder to ``batch-<n>``. It contains the candidate
regions, the new levels, and a manifest of all active levels. A failed run leaves the store intact.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from fleetwake.llm.suffix_dedup import remove_matches
from fleetwake.llm.suffix_index import MIN_BYTES, SPAN_SCHEMA, SORT_DEPTH, SuffixIndex
from fleetwake.session import parallelism
from fleetwake.sources.folders import Folder


class SuffixStore:
    """Stores the suffix index and candidate regions for document batches numbered from 0.

    The first batch fixes ``min_bytes``, ``depth`` and ``n_buckets``. Each bucket of a level is one
    task, so size ``n_buckets`` for the final corpus. It defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = MIN_BYTES,
        depth: int = SORT_DEPTH,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.min_bytes = min_bytes
        self.depth = depth
        self._root = Folder(spark, path)
        self._n_buckets = n_buckets or parallelism(spark)

    @property
    def n_batches(self) -> int:
        """The number of stored batches, which is also the next batch id."""
        return len(self._batches())

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index the next batch, which may be empty. Skip it if ``batch_id`` is already stored.

        This makes reruns idempotent, so documents are not flagged as duplicates of themselves.
        """
        n_stored = self.n_batches
        if not 0 <= batch_id <= n_stored:
            raise ValueError(f"the next batch is {n_stored}, not {batch_id}")
        if batch_id < n_stored:
            return
        batch_name = f"batch-{batch_id:09d}"
        with self._root.staging() as staging_dir:
            self._stage(docs, staging_dir, batch_name)
            if not staging_dir.publish_as(self._root / batch_name):
                raise FileExistsError(f"another run has added batch {batch_id}")

    def remove_repeated_passages(self, docs: DataFrame) -> DataFrame:
        """Deduplicate across all stored batches, like ``suffix_dedup.remove_repeated_passages``.

        ``docs`` must contain the rows of every batch, since matches are verified against the text.
        """
        self._manifest()
        paths = [(self._root / batch / "regions").path for batch in self._batches()]
        regions = self.spark.read.schema(SPAN_SCHEMA).parquet(*paths)
        return remove_matches(docs, regions, self.min_bytes, self.depth)

    def superseded_levels(self) -> list[str]:
        """Return the paths of levels that were merged into larger ones and are safe to delete."""
        all_folders = self._root.glob("batch-*/levels/*")
        in_use = {level.folder for level in self._manifest()}
        return [
            (self._root / folder).path for folder in all_folders if folder not in in_use
        ]

    def _batches(self) -> list[str]:
        return self._root.names("batch-")

    def _manifest(self) -> list[Row]:
        """Collect the small manifest of active levels, oldest first, and validate its settings."""
        if not (batches := self._batches()):
            return []
        levels = self.spark.read.parquet(
            (self._root / batches[-1] / "manifest").path
        ).collect()
        stored_settings = levels[0].min_bytes, levels[0].depth
        if stored_settings != (self.min_bytes, self.depth):
            raise ValueError(
                f"the stored index has (min_bytes, depth) = {stored_settings}"
            )
        return sorted(levels, key=lambda level: level.position)

    def _stage(self, docs: DataFrame, staging_dir: Folder, batch_name: str) -> None:
        existing_levels = self._manifest()
        n_buckets = existing_levels[0].n_buckets if existing_levels else self._n_buckets
        settings = {
            "min_bytes": self.min_bytes,
            "depth": self.depth,
            "n_buckets": n_buckets,
        }
        with SuffixIndex(self.spark, home=staging_dir / "levels", **settings) as index:
            for level in existing_levels:
                index.attach(self._root / level.folder, level.n_batches)
            index.add(docs).write.parquet((staging_dir / "regions").path)
            levels = index.detach()
        published = {
            (self._root / level.folder).path: level.folder for level in existing_levels
        }
        manifest = []
        for position, (folder, n_batches) in enumerate(levels):
            relative_path = published.get(
                folder.path, f"{batch_name}/levels/{folder.path.rpartition('/')[2]}"
            )
            manifest.append(
                {"position": position, "folder": relative_path, "n_batches": n_batches}
            )
        manifest = pa.Table.from_pylist([level | settings for level in manifest])
        self.spark.createDataFrame(manifest).coalesce(1).write.parquet(
            (staging_dir / "manifest").path
        )
