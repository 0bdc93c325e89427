"""Directory operations on any Hadoop-compatible file system.

Output is written to a hidden staging directory and then renamed, so readers see no partial writes.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A path with the file system operations needed to stage and publish output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        fs, path = self._locate()
        return fs.isFile(path)

    def names(self, prefix: str = "") -> list[str]:
        """List sorted names starting with the glob ``prefix``; empty if the path is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path, self._hadoop_class("GlobFilter")(f"{prefix}*"))
        return self._last_parts(statuses, 1)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        fs, path = Folder(self.spark, f"{escaped_path}/{pattern}")._locate()
        statuses = fs.globStatus(path)
        return self._last_parts(statuses, pattern.count("/") + 1) if statuses else []

    def is_empty(self) -> bool:
        """Return whether the directory is missing or empty."""
        fs, path = self._locate()
        return not (fs.exists(path) and fs.listStatusIterator(path).hasNext())

    def parent(self) -> "Folder":
        """Return the parent directory."""
        fs, path = self._locate()
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any URI, in ``DataFrame.inputFiles`` format, is at or under this path."""
        fs, path = self._locate()
        base_uri = _normalize_uri(fs.makeQualified(path).toUri().toString())
        return any(_normalize_uri(uri).startswith(base_uri) for uri in uris)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories, unless the file exists."""
        fs, path = self._locate()
        fs.createNewFile(path)

    def publish_as(self, target: "Folder") -> bool:
        """Rename this path to ``target``. If that directory exists, do nothing and return False."""
        fs, destination = target._locate()
        if fs.isDirectory(destination):
            return False
        self._move_to(target)
        return True

    def publish_over(self, target: "Folder", backup: "Folder") -> None:
        """Rename this file or directory to ``target``, moving any existing target to ``backup``."""
        fs, destination = target._locate()
        if fs.exists(destination):
            target._move_to(backup)
        self._move_to(target)

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a staging path under this directory, hidden from readers and cleaned up on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir / "data"
        finally:
            staging_dir.discard()

    def discard(self) -> None:
        """Delete this directory recursively. Use only if the caller created it in this run."""
        fs, path = self._locate()
        fs.delete(path, True)

    def _move_to(self, target: "Folder") -> None:
        fs, source = self._locate()
        _, destination = target._locate()
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _last_parts(self, statuses, n_parts: int) -> list[str]:
        """Return the last ``n_parts`` components of each path, fetched from the JVM in bulk."""
        paths = self._hadoop_class("FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-n_parts:]) for path in joined.split("\0") if path
        )

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self):
        path = self._hadoop_class("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"
