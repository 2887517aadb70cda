"""Lightweight metadata operations on any Hadoop-compatible file system.

PySpark has no file system API, so this module calls Hadoop's FileSystem API through the JVM.
It can delete only the temporary directories that it creates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def paths(self, pattern: str) -> list[str]:
        """List the qualified paths under this directory that match a glob, in ascending order."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Make this file appear with all of its text at once; false if it exists already.

        Between applications, only a file system whose rename refuses to overwrite, such as HDFS,
        decides a race reliably.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.exists() and self._files.rename(
            temp_file._hadoop_path, self._hadoop_path
        )

    def application_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(temp_dir._hadoop_path)
        self._files.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(temp_dir._hadoop_path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._hadoop_path, True)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._hadoop_path) or ()
