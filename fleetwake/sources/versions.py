"""A versioned table that batch jobs overwrite atomically."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwake.sources.folders import Folder
from fleetwake.sources.parquet import read_parquet, write_parquet

_PREFIX = "version-"


class VersionedTable:
    """A Parquet table whose current snapshot is its highest ``version-<n>`` directory.

    Each version is staged, validated and then committed with a single rename. Readers see either
    the old or the new snapshot, and an interrupted job leaves the old one in place. Earlier
    versions are retained for readers that are still using them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the current version number (starting at 1), or 0 if none has been published."""
        names = self._folder.names(_PREFIX)
        return max((int(name.removeprefix(_PREFIX)) for name in names), default=0)

    def read(self, schema: StructType) -> DataFrame:
        """Read the given columns of the current version. The result is empty if there is none."""
        version = self.version()
        return self._read(
            schema, [self._folder / f"{_PREFIX}{version}"] if version else []
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish the rows as the next version and return a DataFrame that reads it.

        ``check`` is called with the staged rows and can abort the commit by raising.
        """
        target_dir = self._folder / f"{_PREFIX}{self.version() + 1}"
        with self._folder.staging() as staging_dir:
            write_parquet(rows, staging_dir.path, partition_by)
            if check:
                check(self._read(rows.schema, [staging_dir]))
            if not staging_dir.publish_as(target_dir):
                raise RuntimeError(f"another job published {target_dir.path} first")
        return self._read(rows.schema, [target_dir])

    def _read(self, schema: StructType, folders: Sequence[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders]
        return read_parquet(self._folder.spark, schema, paths).select(*schema.names)
