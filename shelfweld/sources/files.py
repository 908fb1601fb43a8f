"""File system helpers that use the Hadoop FileSystem API to support any cluster storage."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()
