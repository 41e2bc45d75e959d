"""Represent sets of source files as DataFrames so that executors can inspect and read them.

A file set has one row per file: ``file_path`` (relative to the root), ``size_bytes``, and either
``location`` and ``modified_ns`` for a file in storage or ``file_bytes`` for one in a table.
Executors open files in storage through Arrow, which supports local and mounted directories, HDFS,
S3, GCS and Azure using credentials from the executor environment.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage
from curbside.workspace import materialize

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "location": pa.string(),
        "modified_ns": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_LISTING_BATCH_ROWS = 10_000
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Cache one connection per bucket or NameNode, since connecting costs more than opening a file.
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def list_archived_files(archive: DataFrame) -> DataFrame:
    """Build a file set from an archive table with ``file_path`` and ``file_bytes`` columns."""
    return archive.select(
        "file_path",
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        "file_bytes",
    )


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Build a file set from a single file, a directory tree, or selected top-level ``folders``.

    All files are included regardless of name. Spark's ``binaryFile`` source is unsuitable because
    it skips empty files and names starting with ``_`` or ``.``. Executors list one directory level
    at a time, and only once, so a file that arrives mid-job cannot bypass validation.
    """
    root = root.rstrip("/") if "://" in root else storage.qualify_path(spark, root)
    filesystem, path = resolve_filesystem(root)
    info = filesystem.get_file_info(path)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"no such file or folder: {root}")
    if info.is_file:
        entry = (info.base_name, info.size, root, info.mtime_ns, False)
        return _create_listing_df(spark, [entry]).drop("is_folder")
    pending_dirs = _create_listing_df(
        spark,
        [(folder, 0, f"{root}/{folder}".rstrip("/"), 0, True) for folder in folders],
    )
    levels = []
    while not levels or not pending_dirs.isEmpty():
        levels.append(
            materialize(
                spread(pending_dirs).mapInArrow(_list_children, pending_dirs.schema)
            )
        )
        pending_dirs = levels[-1].filter("is_folder")
    return reduce(DataFrame.union, levels).filter(~F.col("is_folder")).drop("is_folder")


def _to_record_batch(entries: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(entries, pa.struct(_LISTING_SCHEMA))
    )


def _create_listing_df(spark: SparkSession, entries: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(pa.table(_to_record_batch(entries)))


def _list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(folder["location"])
            for info in filesystem.get_file_info(fs.FileSelector(path)):
                file_path = f"{folder['file_path']}/{info.base_name}".lstrip("/")
                location = f"{folder['location']}/{info.base_name}"
                if info.is_file or info.type == fs.FileType.Directory:
                    yield file_path, info.size, location, info.mtime_ns, not info.is_file

    entries = iter_entries()
    while chunk := list(islice(entries, _LISTING_BATCH_ROWS)):
        yield _to_record_batch(chunk)


def filter_data_files(files: DataFrame) -> DataFrame:
    """Filter out the marker files and staging directories of a Spark-written table."""
    return files.filter(~F.col("file_path").rlike("(^|/)[._]"))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.match(
        r"(?s)(?:(\w+):(?=/))?(?://([^/]*))?(.*)", location
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, base_path = _connections[base_uri]
    return filesystem, (base_path.rstrip("/") + path).rstrip("/")


def is_packed(files: DataFrame) -> bool:
    """Return whether a file set stores its file contents inline."""
    return "file_bytes" in files.columns


def spread(files: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition a listing of files in storage, as its small rows do not reflect the read cost."""
    num_partitions = max(
        min_partitions, files.sparkSession.sparkContext.defaultParallelism
    )
    return files if is_packed(files) else files.repartition(num_partitions)


def relative_file_path(spark: SparkSession, root: str, location: Column) -> Column:
    """Convert a location from a Spark file source to a ``file_path`` relative to ``root``."""
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    return F.substr(location, F.lit(len(prefix) + 1))


def iter_open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each file set row with a handle that stays open for one iteration. Runs on executors."""
    for batch in batches:
        has_content = "file_bytes" in batch.schema.names
        rows = (batch.drop_columns("file_bytes") if has_content else batch).to_pylist()
        for index, row in enumerate(rows):
            if has_content:
                source = pa.BufferReader(batch["file_bytes"][index].as_buffer())
            else:
                filesystem, path = resolve_filesystem(row["location"])
                source = filesystem.open_input_file(path)
            with source:
                yield row, source
