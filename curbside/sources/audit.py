"""Detect empty and corrupt files in a file set before they cause a scan to fail."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbside.functions.values import sum_or_zero
from curbside.sources.files import iter_open_files, is_packed, spread
from curbside.sources.parquet_tables import read_table, save_table
from curbside.workspace import materialize

log = logging.getLogger(__name__)

VALID = "valid"
EMPTY = "empty"
CORRUPT = "corrupt"

SLICE_BYTES = 64 * 1024 * 1024
BATCH_ROWS = 8_192
MAX_LOGGED_FILES = 20

_FILE_VERSION_KEYS = ["location", "size_bytes", "modified_ns"]
_AUDIT_CACHE_SCHEMA = "location string, size_bytes bigint, modified_ns bigint, status string, is_deep boolean"
_INSPECTION_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "row_count": pa.int64(),
        "column_count": pa.int32(),
        "column_names": pa.list_(pa.string()),
        "column_types": pa.list_(pa.string()),
        "is_sound": pa.bool_(),
    }
)


def filter_parquet_files(files: DataFrame) -> DataFrame:
    """Return the files whose path ends in ``.parquet``."""
    return files.where(F.col("file_path").endswith(".parquet"))


def slice_files(files: DataFrame, slice_bytes: int | None = SLICE_BYTES) -> DataFrame:
    """Split large files in storage for parallel reads, one row per ``slice`` of ``slices``."""
    is_splittable = slice_bytes is not None and not is_packed(files)
    num_slices = (
        F.floor(F.col("size_bytes") / slice_bytes) + 1 if is_splittable else F.lit(1)
    )
    slice_index = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    slices_df = files.withColumn("slices", num_slices).withColumn("slice", slice_index)
    total_bytes = (
        files.agg(sum_or_zero("size_bytes")).first()[0] if is_splittable else 0
    )
    return spread(slices_df, total_bytes // SLICE_BYTES)


def read_slice(
    parquet: pq.ParquetFile, file_slice: dict, columns: Sequence[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the row groups assigned to a slice in bounded batches. Runs on executors."""
    for row_group in range(
        file_slice["slice"], parquet.num_row_groups, file_slice["slices"]
    ):
        remaining_rows = parquet.metadata.row_group(row_group).num_rows
        for batch in parquet.iter_batches(
            BATCH_ROWS, [row_group], columns, use_threads=False
        ):
            remaining_rows -= batch.num_rows
            yield batch
        if remaining_rows:
            raise ValueError(
                f"{file_slice['file_path']} does not hold the rows that its footer states"
            )


def inspect_files(
    files: DataFrame, deep: bool = False, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Classify each file as valid, empty or corrupt, and return its Parquet footer metadata.

    ``footer_status`` is based on the footer only. ``deep`` also decodes all data to populate
    ``deep_status``, which is otherwise null. ``status`` reflects the most thorough check run.
    """
    slices_df = slice_files(files, slice_bytes if deep else None)
    results_df = slices_df.mapInArrow(
        partial(_inspect, deep=deep), from_arrow_schema(_INSPECTION_SCHEMA)
    )
    if deep and not is_packed(files):
        group_keys = [name for name in _INSPECTION_SCHEMA.names if name != "is_sound"]
        results_df = results_df.groupBy(*group_keys).agg(
            F.bool_and("is_sound").alias("is_sound")
        )
    when_empty = F.when(F.col("size_bytes") == 0, EMPTY)
    footer_status = when_empty.when(F.col("row_count").isNotNull(), VALID).otherwise(
        CORRUPT
    )
    status = when_empty.when(F.col("is_sound"), VALID).otherwise(CORRUPT)
    return results_df.withColumns(
        {
            "footer_status": footer_status,
            "deep_status": F.when(F.lit(deep), status),
            "status": status,
        }
    ).drop("is_sound")


def get_file_statuses(
    files: DataFrame, deep: bool, ledger: str | None = None
) -> DataFrame:
    """Return ``file_path`` and ``status`` for files in storage, inspecting each at most once.

    The ``ledger`` table caches results across runs. A file is not reopened if it has an entry with
    the same size and modification time from a check that was at least as thorough.
    """
    if ledger is None:
        return materialize(inspect_files(files, deep).select("file_path", "status"))
    ledger_df = read_table(files.sparkSession, ledger, _AUDIT_CACHE_SCHEMA).where(
        F.col("is_deep") >= deep
    )
    cached_statuses = ledger_df.groupBy(*_FILE_VERSION_KEYS).agg(
        F.max_by("status", "is_deep").alias("status")
    )
    joined_df = materialize(files.join(cached_statuses, _FILE_VERSION_KEYS, "left"))
    cache_misses = joined_df.where(F.col("status").isNull()).drop("status")
    cache_hits = joined_df.dropna(subset="status").select("file_path", "status")
    if cache_misses.isEmpty():
        return cache_hits
    new_statuses = get_file_statuses(cache_misses, deep)
    new_entries = cache_misses.join(new_statuses, "file_path").select(
        *_FILE_VERSION_KEYS, "status"
    )
    new_entries.withColumn("is_deep", F.lit(deep)).write.parquet(ledger, mode="append")
    return cache_hits.union(new_statuses)


def _inspect(batches: Iterable[pa.RecordBatch], deep: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _inspect_file(file_slice, source, deep)
            for file_slice, source in iter_open_files([batch])
        ]
        yield pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)


def _inspect_file(file_slice: dict, source: pa.NativeFile, deep: bool) -> dict:
    """Mark a file as corrupt only if its bytes are readable but still fail to decode.

    Arrow raises the same errors for storage failures as for corrupt data. If reading the raw
    bytes fails, the task fails and Spark retries it.
    """
    result = _try_decoding(file_slice, source, deep)
    if result["is_sound"]:
        return result
    source.seek(0)
    while source.read(SLICE_BYTES):
        pass
    return _try_decoding(file_slice, source, deep)


def _try_decoding(file_slice: dict, source: pa.NativeFile, deep: bool) -> dict:
    result = {**file_slice, "is_sound": True}
    try:
        parquet = pq.ParquetFile(source)
        result.update(
            row_count=parquet.metadata.num_rows,
            column_count=parquet.metadata.num_columns,
            column_names=parquet.schema_arrow.names,
            column_types=[
                infer_spark_type(arrow_type)
                for arrow_type in parquet.schema_arrow.types
            ],
        )
        for batch in read_slice(parquet, file_slice) if deep else ():
            batch.validate()
    except MemoryError:
        raise
    except (pa.ArrowException, OSError, ValueError):
        result["is_sound"] = False
    return result


def infer_spark_type(arrow_type: pa.DataType) -> str | None:
    """Map an unknown column's Arrow type to a Spark type, or to None for the null type."""
    if pa.types.is_dictionary(arrow_type):
        return infer_spark_type(arrow_type.value_type)
    if pa.types.is_integer(arrow_type) and arrow_type != pa.uint64():
        return "bigint"
    if (
        pa.types.is_integer(arrow_type)
        or pa.types.is_floating(arrow_type)
        or pa.types.is_decimal(arrow_type)
    ):
        return "double"
    if pa.types.is_timestamp(arrow_type) or pa.types.is_date(arrow_type):
        return "timestamp_ntz"
    return None if pa.types.is_null(arrow_type) else "string"


def report_skipped(
    skipped_df: DataFrame, report_path: str, level: int = logging.WARNING
) -> DataFrame:
    """Overwrite ``report_path`` with the skipped files and statuses, log them and return the table."""
    report_df = save_table(skipped_df.select("file_path", "status"), report_path)
    log_skipped(report_df, report_path, level)
    return report_df


def log_skipped(
    skipped_df: DataFrame, report_path: str, level: int = logging.WARNING
) -> None:
    """Log the first few skipped files and statuses, pointing to ``report_path`` if there are more."""
    sample_rows = (
        skipped_df.select("file_path", "status")
        .orderBy("file_path")
        .take(MAX_LOGGED_FILES + 1)
    )
    for file_path, status in sample_rows[:MAX_LOGGED_FILES]:
        log.log(level, "skipped %s: %s", file_path, status)
    if len(sample_rows) > MAX_LOGGED_FILES:
        log.log(
            level,
            "skipped %d files in all, which %s lists",
            skipped_df.count(),
            report_path,
        )
