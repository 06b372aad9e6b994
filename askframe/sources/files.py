"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self.location = str(location).rstrip("/")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def create_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self._create_unique(prefix)
        self._system.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        name = self._create_unique(prefix)
        try:
            yield f"{self.location}/{name}"
        finally:
            self.remove_own(name)

    def remove_own(self, name: str) -> None:
        """Recursively delete a uniquely named subdirectory. The caller must have created it during this run."""
        self._system.delete(self._path(name), True)

    def _create_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        return name
