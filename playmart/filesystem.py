"""Utilities for small metadata files and folder listings on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def count_matches(self, pattern: str) -> int:
        return len(self._hadoop.globStatus(self._path(pattern)) or ())

    def size_of_matches(self, pattern: str) -> int:
        """Return the total size in bytes of the files and folders matching a glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or ()
        return sum(
            self._hadoop.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def files_of_matches(self, pattern: str) -> dict[str, int]:
        """Map each file matching a glob pattern to its size, recursing into matching folders."""
        sizes = {}
        stack = list(self._hadoop.globStatus(self._path(pattern)) or ())
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack.extend(self._hadoop.listStatus(status.getPath()))
            else:
                sizes[status.getPath().toString()] = status.getLen()
        return sizes

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            self._hadoop.delete(temp_path, False)
            raise FileExistsError(path)

    def fresh_folder(self, prefix: str) -> ScratchFolder:
        """Return a unique scratch folder, named ``prefix`` plus a random suffix, without creating it."""
        return ScratchFolder(
            prefix, lambda path: self._hadoop.delete(self._path(path), True)
        )


class ScratchFolder:
    """A randomly named folder owned by the current run. It is the only kind of folder the library deletes."""

    def __init__(self, prefix: str, delete_fn: Callable[[str], object]) -> None:
        self._delete = delete_fn
        self.path = f"{prefix}{uuid.uuid4().hex[:12]}"
        self.name = self.path.rpartition("/")[2]

    def discard(self, subfolder: str = "") -> None:
        self._delete(f"{self.path}/{subfolder}")


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to a ``pyarrow.fs`` URI."""
    return quote(re.sub("^s3a:", "s3:", path), safe=":/@")
