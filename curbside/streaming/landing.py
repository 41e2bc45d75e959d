"""Incremental, exactly-once ingestion of monthly files from a landing folder."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.ordering import number_rows
from curbside.operators.quality import clean_trips
from curbside.operators.schema import add_year
from curbside.services import ALL_SERVICES
from curbside.sources import storage
from curbside.sources.audit import log_skipped
from curbside.sources.files import list_files
from curbside.sources.parquet_tables import (
    BY_SERVICE_AND_YEAR,
    read_folders,
    read_table,
    get_stored_types,
)
from curbside.sources.trip_files import (
    INGESTED,
    UNREADABLE,
    resolve_source_columns,
    read_trip_files,
    select_trip_files,
    skipped_files,
    validate_trip_files,
)
from curbside.streaming.runtime import batch_writer, start_foreach_batch, stream_table
from curbside.workspace import materialize

_PATH_SCHEMA = "file_path string"


def run_incremental_ingest(
    spark: SparkSession,
    root: str,
    output: str,
    files_per_batch: int | None,
    every: str | None,
) -> None:
    """Ingest all new files once, or poll at the interval ``every``, such as "30 seconds"."""
    poll_seconds = (
        every and spark.sql(f"SELECT INTERVAL {every}").first()[0].total_seconds()
    )
    while True:
        listing = list_files(spark, root)
        reject_batch_table(spark, f"{output}/trips")
        start_ingestion(
            watch_folder(listing, output, files_per_batch), output
        ).awaitTermination()
        ingest_skipped_files(listing, output)
        if not every:
            return
        time.sleep(poll_seconds)


def watch_folder(
    listing: DataFrame, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the new trip files in a folder listing as a streaming file set, oldest first.

    Their paths are appended to the ``arrivals`` table, and Spark tracks which parts of that table
    it has processed. Streaming the folder directly would load every file name, old and new, onto
    the driver on each poll. A file must get its final name only once it is fully written. See
    :func:`ingest_skipped_files` for files that the stream never emits.
    """
    spark = listing.sparkSession
    table_path = f"{output}/arrivals"
    storage.touch(spark, f"{table_path}/_OPEN")
    registered = read_folders(
        spark, table_path, schema=_PATH_SCHEMA, recursiveFileLookup=True
    )
    processed = read_table(spark, f"{output}/files", _PATH_SCHEMA).select("file_path")
    seen = _with_shuffle_hint(registered.union(processed))
    new_files = materialize(
        select_trip_files(listing).join(seen, "file_path", "left_anti")
    )
    for file_batch in _iter_file_batches(new_files, files_per_batch):
        # Use one folder per write, since an append would also commit a failed write's leftovers.
        file_batch.select("file_path").write.parquet(f"{table_path}/{time.time_ns()}")
    arrivals = stream_table(
        spark, table_path, 1 if files_per_batch else None, _PATH_SCHEMA
    )
    return arrivals.join(_with_shuffle_hint(listing), "file_path")


def _iter_file_batches(files: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Yield all files at once, or oldest first in single-partition batches of at most ``size``."""
    file_count = files.count()
    if file_count and size:
        numbered = number_rows(files, ["modified_ns", "file_path"])
        for offset in range(0, file_count, size):
            yield numbered.filter(
                F.col("row_no").between(offset + 1, offset + size)
            ).repartition(1)
    elif file_count:
        yield files


def _with_shuffle_hint(files: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since a broadcast would collect these paths on the driver."""
    return files.hint("merge")


def reject_batch_table(spark: SparkSession, table_path: str) -> None:
    """Raise if a batch job wrote the table, since streaming requires ``batch_id`` partitions."""
    if storage.find(spark, table_path, "service=*/year=*/part-*", limit=1):
        raise ValueError(
            f"{table_path} was written by a batch job; use add_month_to_curated or another output folder"
        )


def start_ingestion(files: DataFrame, output: str) -> StreamingQuery:
    """Append each new file's cleaned trips to ``trips`` and its ingestion status to ``files``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = materialize(batch)
        _ingest_batch(
            new_files, validate_trip_files(new_files, strict=True), batch_id, output
        )

    return start_foreach_batch(select_trip_files(files), process_batch, output)


def ingest_skipped_files(listing: DataFrame, output: str) -> None:
    """Ingest the files that the stream skips.

    These are unreadable files that were redelivered, and files missing when their batch ran.

    ``listing`` must have been taken before the stream last caught up, so that the stream will not
    process any of them later. These extra batches have ids counting down from -1.
    """
    schema = "file_path string, status string, batch_id int"
    file_log = read_table(listing.sparkSession, f"{output}/files", schema)
    completed = _with_shuffle_hint(file_log.filter(F.col("status") != UNREADABLE))
    pending = materialize(
        select_trip_files(listing).join(completed, "file_path", "left_anti")
    )
    report = validate_trip_files(pending, strict=True)
    changes = materialize(
        report.join(_with_shuffle_hint(file_log), ["file_path", "status"], "left_anti")
    )
    if not changes.isEmpty():
        batch_id = file_log.agg(F.least(F.min("batch_id"), F.lit(0))).first()[0] - 1
        _ingest_batch(
            pending.join(changes, "file_path", "left_semi"), changes, batch_id, output
        )


def _ingest_batch(
    files: DataFrame, report: DataFrame, batch_id: int, output: str
) -> None:
    """Write the cleaned trips first and the report last, so an interrupted batch is retried."""
    table_path = f"{output}/trips"
    log_skipped(skipped_files(report), f"{output}/files")
    if not report.filter(F.col("status") == INGESTED).isEmpty():
        columns = resolve_source_columns(
            report, get_stored_types(files.sparkSession, table_path, ALL_SERVICES)
        )
        trips = add_year(clean_trips(read_trip_files(files, report, delivered=columns)))
        batch_writer(trips, batch_id, BY_SERVICE_AND_YEAR).parquet(table_path)
    batch_writer(report.drop("columns"), batch_id).parquet(f"{output}/files")
