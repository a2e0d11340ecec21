"""Path utilities for any Hadoop-compatible file system. None of them delete files."""

import re
from typing import Any

from pyspark.sql import SparkSession

# Write the ``_SUCCESS`` marker on commit even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a valid streaming source path, converting a single file to a glob that matches it."""
    return re.sub(r"([^/]+)\Z", r"{\1}", path) if is_file(spark, path) else path


def has_data(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` contains a file that Spark would read, without a full listing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        is_hidden = entry.getPath().getName().startswith(("_", "."))
        if not is_hidden and (
            entry.isFile() or has_data(spark, entry.getPath().toString())
        ):
            return True
    return False


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
