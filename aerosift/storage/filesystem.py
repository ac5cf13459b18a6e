"""Metadata and small-file utilities built on the Hadoop FileSystem that Spark resolves for a path."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


class TemporaryFolder:
    """A uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = make_folder(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._filesystem, self._location = _get_filesystem_and_path(spark, self.path)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    filesystem, glob_path = _get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)) > 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path and rename it, so readers never see partial content."""
    filesystem, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid4().hex}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not filesystem.rename(temp_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"could not publish {path}")
