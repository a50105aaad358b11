"""Directory operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system, with the few operations that Spark's writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def is_empty(self) -> bool:
        """Return whether the directory is missing or contains only entries that Spark's readers ignore."""
        return not self.count("[!_.]*")

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        )

    def publish_as(self, target: Folder) -> None:
        """Commit staged output by renaming it to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in this directory, or None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._fs.open(file._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory."""
        staging_file = StagingFolder(self)
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_file.publish_as(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []


class StagingFolder(Folder):
    """A unique temporary path that this process owns and can safely delete."""

    def __init__(self, parent: Folder, prefix: str = "_draft"):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
