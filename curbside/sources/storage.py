"""Path utilities for any Hadoop filesystem that Spark is configured to use."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, into memory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the marker written by :func:`mark_complete`."""
    return exists(spark, f"{folder}/_COMPLETE")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a directory as fully written, since not every output committer writes a marker."""
    touch(spark, f"{folder}/_COMPLETE")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory. Use only on directories created by this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def find(
    spark: SparkSession, folder: str, pattern: str, limit: int | None = None
) -> list[str]:
    """Return up to ``limit`` paths under ``folder`` that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    matches = filesystem.globStatus(hadoop_path) or []
    return [
        matches[index].getPath().toString() for index in range(len(matches))[:limit]
    ]
