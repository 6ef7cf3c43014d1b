"""File utilities for any file system Spark is configured to use (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Location:
    """A path and its associated Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def modified_at(self) -> int | None:
        """Return the modification time in milliseconds, or None if this exact path does not exist."""
        if not self._system.exists(self._path):
            return None
        return self._system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())

    def _glob(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
