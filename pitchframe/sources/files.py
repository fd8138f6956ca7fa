"""Hadoop FileSystem helpers for small files on local disk, HDFS or object storage."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist, with glob characters escaped so Spark reads them literally."""
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths if exists(spark, path)
    ]


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small folder, or return an empty list if it does not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    filesystem, hadoop_path = _locate(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    filesystem, hadoop_path = _locate(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within a file system. The target's parent folder must already exist."""
    filesystem, hadoop_path = _locate(spark, path)
    if not filesystem.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}.")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders created by this process."""
    filesystem, hadoop_path = _locate(spark, path)
    filesystem.delete(hadoop_path, True)


def task_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the form PyArrow expects on executors."""
    filesystem, hadoop_path = _locate(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    return re.sub(r"\As3[an]:", "s3:", uri)
