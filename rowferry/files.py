"""File utilities that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._new_path(self.child(name)))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of direct children that match a glob pattern."""
        return [status.getPath().getName() for status in self._entries("", pattern)]

    def count(self, name: str = "") -> int:
        """Count the direct children of a subdirectory."""
        return len(self._entries(name, "*"))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of a file or directory tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._new_path(self.child(name))).getLength()
            if self.has(name)
            else 0
        )

    def modified_at(self, name: str) -> float:
        """Return a file's modification time in epoch seconds."""
        return (
            self._files.getFileStatus(
                self._new_path(self.child(name))
            ).getModificationTime()
            / 1000
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._new_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Write a new UTF-8 text file using `create`."""
        self.create(name, content.encode())

    def create(self, name: str, content: bytes) -> None:
        """Write a small new file to a temporary path and rename it, so readers never see a partial file."""
        temp_path = self.child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(self._new_path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def move_in(self, source_path: str, name: str) -> None:
        """Move a completed file or directory to `name`, which must not already exist."""
        target_path = self._new_path(self.child(name))
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._new_path(source_path), target_path
        ):
            raise FileExistsError(self.child(name))

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it on exit."""
        path = self.child(f"_scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._new_path(path))
        try:
            yield path
        finally:
            self._files.delete(self._new_path(path), True)

    def _entries(self, name: str, pattern: str) -> Sequence:
        dir_path = self._new_path(self.child(name))
        return (
            self._files.listStatus(dir_path, _glob_filter(self._jvm, pattern))
            if self._files.exists(dir_path)
            else []
        )


@cache
def _glob_filter(jvm, pattern: str):
    return getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
