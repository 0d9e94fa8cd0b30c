"""Path utilities for any file system supported by Spark."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: object) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", str(path))


class Location:
    """A file or directory accessed through the Hadoop FileSystem API, on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def holds(self, path: str) -> bool:
        """Return whether a fully qualified path is this location or one of its descendants."""
        return path == self._text or path.startswith(f"{self}/")

    def require_folder(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"There is no folder {self}")
        if not self.is_folder():
            raise NotADirectoryError(f"{self} is a file, not a folder")

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def files_where(
        self, predicate: Callable[[str, int], bool]
    ) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, size, mtime in milliseconds) for files matching ``predicate(path, size)``."""
        pending_dirs = [("", self._path)]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for status in self._file_system.listStatus(directory):
                path = prefix + status.getPath().getName()
                if status.isDirectory():
                    pending_dirs.append((f"{path}/", status.getPath()))
                elif predicate(path, size := status.getLen()):
                    yield path, size, status.getModificationTime()

    def _glob(self, pattern: str):
        return (
            self._file_system.globStatus(
                Location(self._spark, f"{literal_path(self)}/{pattern}")._path
            )
            or []
        )

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create this directory and delete it on exit. If it already exists, raise and leave it untouched."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self._file_system.mkdirs(self._path)
        try:
            yield
        finally:
            self._file_system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"Another job has just written {self}")
