"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``folder`` that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last entry of ``names(folder, pattern)`` without fetching the others."""
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, folder: str, pattern: str) -> Sequence:
        return (
            self._system.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI that resolves identically in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and folders that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. Fails if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named folder under ``parent`` and delete it on exit."""
        folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def rename(self, path: str, target: str) -> None:
        """Rename a file or folder to ``target``. Fails if ``target`` already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise FileExistsError(target)
