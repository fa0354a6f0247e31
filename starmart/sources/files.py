"""Helpers for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

PARQUET_OPTIONS = {"compression": "zstd"}


class Folder:
    """A directory on a Hadoop-compatible file system. Its fully qualified `path` need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._entry(""))

    def delete(self, name: str) -> None:
        """Delete an entry recursively. Only use this on entries that the caller created."""
        if not self._fs.delete(self._entry(name), True) and self.holds(name):
            raise OSError(f"cannot delete {self.path}/{name}")

    def move(self, name: str, destination: Folder) -> None:
        """Move an entry to another directory on the same file system, keeping its name."""
        destination.create()
        if not self._fs.rename(self._entry(name), destination._entry(name)):
            raise OSError(f"cannot move {self.path}/{name} to {destination.path}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        self.create_file(name, json.dumps(value).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Write a temp file and rename it into place, raising `FileExistsError` if `name` exists."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._entry(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def last_number(self, suffix: str) -> int:
        """Return the highest n among the consecutive files `1<suffix>` to `n<suffix>`, or 0 if none.

        Exponential search needs only O(log n) lookups, whereas a directory listing is O(n).
        """
        highest, step = 0, 1
        while step:
            if self.holds(f"{highest + step}{suffix}"):
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return highest
