"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

# Captures the path (without scheme or authority) and length from a Hadoop FileStatus string.
_FILE_STATUS_PATTERN = (
    r"(?s)path=[^/]*+(?://[^/]*+)?(.*); isDirectory=false; length=(\d+)"
)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or object storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path with scheme and authority, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def absolute_path(self, path: str) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def all_files(self, folder: str) -> DataFrame:
        """Recursively list the absolute ``path`` and ``size_bytes`` of every file under a folder.

        Unlike Spark's listing, this includes empty files and names that start with ``_`` or ``.``.
        The listing is converted to a DataFrame in the JVM, without passing through Python.
        """
        jvm = self._spark._jvm
        status_iterator = self._fs.listFiles(self._path(folder), True)
        statuses = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(
            status_iterator
        )
        collections = jvm.org.apache.commons.collections4
        status_strings = collections.CollectionUtils.collect(
            statuses, collections.TransformerUtils.stringValueTransformer()
        )
        java_dataset = self._spark._jsparkSession.createDataset(
            status_strings, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(java_dataset.toDF(), self._spark).select(
            regexp_extract("value", _FILE_STATUS_PATTERN, 1).alias("path"),
            regexp_extract("value", _FILE_STATUS_PATTERN, 2)
            .cast("bigint")
            .alias("size_bytes"),
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit. Fails if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. Fails if the path already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, or raise ``FileNotFoundError`` if it does not exist."""
    fs = FileSystem(spark, str(path))
    if not fs.exists(str(path)):
        raise FileNotFoundError(path)
    return fs.qualified(str(path))


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert an existing path to a URI that Arrow's file systems can open in a Python worker."""
    return quote(re.sub("^s3a:", "s3:", resolve_existing_path(spark, path)), safe=":/@")
