"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

READY_MARK, SUCCESS_MARK = "_READY", "_SUCCESS"
_PART_FILE_PREFIXES = ("part-", ".part-")
_METADATA_PREFIXES = (".spark-staging-", "_", "._")


class StorageError(OSError):
    """Raised when a directory or table cannot be safely used or overwritten."""


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as ``file`` or ``hdfs``."""
    fs, _ = _resolve(spark, path)
    return fs.getUri().getScheme()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob, without listing unrelated subtrees."""
    fs, hadoop_path = _resolve(spark, f"{literal_path(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def require_partition_layout(
    spark: SparkSession, directory: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if the directory contains anything but Spark output with the given partitioning.

    An overwrite replaces the directory's entire contents, so a mistyped path must fail first.
    """
    require_allowed_prefixes(
        spark,
        directory,
        [f"{partition_by[0]}="] if partition_by else _PART_FILE_PREFIXES,
    )


def require_allowed_prefixes(
    spark: SparkSession, directory: str, prefixes: Sequence[str]
) -> None:
    """Raise if the directory contains anything but metadata and names with the given prefixes."""
    allowed_prefixes = (*prefixes, *_METADATA_PREFIXES)
    unexpected_names = [
        name
        for name in list_names(spark, directory)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_names:
        raise StorageError(
            f"{directory} belongs to something else: it holds {unexpected_names[0]}."
        )


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARK}")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write the ``_SUCCESS`` marker if it is missing, since a cluster may have it disabled."""
    if not has_success_marker(spark, directory):
        touch(spark, f"{directory}/{SUCCESS_MARK}")


def require_success_marker(spark: SparkSession, directory: str) -> None:
    """Raise if ``_SUCCESS`` is missing, since a partial write would read as a smaller table."""
    if not has_success_marker(spark, directory):
        raise StorageError(f"{directory} is missing or was not written to the end.")


class StagingDirectory:
    """A uniquely named directory that a run writes to, marks as ready and deletes after use."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def mark_ready(self) -> None:
        """Write the ``_READY`` marker to signal that the staged data is complete."""
        touch(self._spark, f"{self.path}/{READY_MARK}")

    def remove(self) -> None:
        """Delete the directory, marker first, so a partially deleted one never appears ready."""
        for target_path in (f"{self.path}/{READY_MARK}", self.path):
            fs, hadoop_path = _resolve(self._spark, target_path)
            fs.delete(hadoop_path, True)


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
