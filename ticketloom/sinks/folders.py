"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark readers ignore files and folders with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._handle)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def entries(self) -> Iterator[str]:
        """Iterate over the names of non-hidden entries, fetching each lazily from the JVM."""
        statuses = self._file_system.listStatus(self._handle) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def holds_data(self) -> bool:
        """Return whether the folder contains any non-hidden entries."""
        return any(self.entries())

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with `prefix`, with the prefix removed."""
        return [
            name.removeprefix(prefix)
            for name in self.entries()
            if name.startswith(prefix)
        ]

    def move_to(self, target: Self) -> None:
        """Rename the folder to `target`, which must not exist."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    @contextmanager
    def draft(self) -> Iterator[Self]:
        """Yield a new hidden staging subfolder, deleting it and any remaining contents on exit."""
        staging_dir = self / f"_draft-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def discard(self) -> None:
        """Delete the folder recursively. Use only on folders written by the current run."""
        self._file_system.delete(self._handle, True)
