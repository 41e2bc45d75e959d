"""Jobs that process source files in a landing directory.

The directory contains either a file tree of any depth or a ``landing_files`` table that stores
such a tree. All files are included, regardless of subdirectory names.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.file_names import file_name, extract_year
from curbside.functions.values import any_of
from curbside.operators.schema import (
    CORE_COLUMNS,
    ROLE_PATTERNS,
    add_year,
    to_raw_schema,
    find_role_column,
)
from curbside.plans.ingest import LENIENT_ROW_GROUP_ROWS, LENIENT_YEARS
from curbside.services import ALL_SERVICES, YELLOW
from curbside.sources import curated, text_files
from curbside.sources.audit import (
    VALID,
    inspect_files,
    filter_parquet_files,
    report_skipped,
)
from curbside.sources.parquet_tables import overwrite_partitions
from curbside.sources.tables import YELLOW_LENIENT, list_landing_files
from curbside.sources.trip_files import (
    resolve_source_columns,
    read_trip_files,
    select_trip_files,
    skipped_files,
    validate_trip_files,
)
from curbside.streaming.landing import run_incremental_ingest
from curbside.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def _files_with_valid_footer(spark: SparkSession, landing: str) -> DataFrame:
    audit_results = inspect_files(
        filter_parquet_files(list_landing_files(spark, landing))
    )
    return audit_results.filter(F.col("status") == VALID)


def audit_files(spark: SparkSession, landing: str, deep: bool = True) -> DataFrame:
    """Classify Parquet files as valid, empty or corrupt by footer and, if ``deep``, a full scan."""
    return inspect_files(
        filter_parquet_files(list_landing_files(spark, landing)), deep
    ).select(
        "file_path",
        "size_bytes",
        "footer_status",
        "deep_status",
        "row_count",
        "column_count",
    )


def detect_column_roles(spark: SparkSession, landing: str) -> DataFrame:
    """Detect the pickup time, pickup zone, distance and fare columns in each Parquet file."""
    column_names = F.col("column_names")
    role_columns = [
        find_role_column(column_names, role).alias(f"{role}_column")
        for role in ROLE_PATTERNS
    ]
    is_usable = F.col("time_column").isNotNull() & F.col("zone_column").isNotNull()
    files = _files_with_valid_footer(spark, landing)
    return files.select("file_path", *role_columns).withColumn("is_usable", is_usable)


def storage_per_year(spark: SparkSession, landing: str) -> DataFrame:
    """Sum the sizes of valid Parquet files, grouped by the year in the file name."""
    return (
        _files_with_valid_footer(spark, landing)
        .groupBy(extract_year(file_name(F.col("file_path"))).alias("year"))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
        .filter(F.col("year").isNotNull())
        .withColumn("size_gib", F.col("size_bytes") / 2**30)
    )


def scan_drifting_files(
    spark: SparkSession,
    landing: str,
    services: Sequence[str] = ALL_SERVICES,
    years: Sequence[int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read all valid trip files into a common schema without cleaning the rows.

    Writes the ``skipped_files`` table.
    """
    landing_files = list_landing_files(spark, landing)
    if filter_parquet_files(landing_files).isEmpty():
        raise FileNotFoundError(f"no Parquet file in {landing}")
    files = select_trip_files(landing_files, services, years)
    report = validate_trip_files(files, strict=False)
    report_skipped(
        skipped_files(report), f"{resolve_output_dir(spark, output_dir)}/skipped_files"
    )
    return read_trip_files(files, report, CORE_COLUMNS).drop("has_passenger_count")


def ingest_landing_files(
    spark: SparkSession,
    landing: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
    strict: bool = True,
) -> DataFrame:
    """Ingest monthly files into the curated table, handling schema drift and corrupt files.

    Writes all source columns to ``trips``, fully overwriting each service that has a usable trip.
    Returns a per-file status report, also written to ``files``. If ``strict`` is false, all
    readable trips from any year are kept as is, for example for data quality profiling.
    """
    files = select_trip_files(list_landing_files(spark, landing), services)
    return curated.overwrite_services(
        files, resolve_output_dir(spark, output_dir), strict
    ).outcomes


def curated_column_coverage(
    spark: SparkSession, landing: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the monthly files and report each source column's completeness per service and year.

    Writes the same outputs as ``ingest_landing_files``.
    """
    files = select_trip_files(list_landing_files(spark, landing))
    ingest_result = curated.overwrite_services(
        files, resolve_output_dir(spark, output_dir)
    )
    return curated.column_coverage(ingest_result)


def add_month_to_curated(
    spark: SparkSession, landing: str, output_dir: str, month: str
) -> DataFrame:
    """Append the files for ``month`` (YYYY-MM) to the ``trips`` table written by a batch ingest.

    Other months' files are not read and existing files are not modified. Trips already in the table
    are skipped. Returns a per-file status report, also written to ``added_files``.
    """
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month written YYYY-MM")
    files = select_trip_files(list_landing_files(spark, landing))
    return curated.append_month(files, resolve_output_dir(spark, output_dir), month)


def load_yellow_files(
    spark: SparkSession,
    landing: str,
    output_dir: str | None = None,
    years: Sequence[int] = LENIENT_YEARS,
) -> DataFrame:
    """Ingest monthly yellow files uncleaned, with all source columns, partitioned by pickup year.

    Missing values in each file's numeric columns are zero-filled. Overwrites the ``years``
    partitions of ``yellow_lenient``, unless there are no usable trips. Writes ``skipped_files``.
    """
    name = file_name(F.col("file_path"))
    matches_year = any_of(
        name.startswith(f"{YELLOW.name}_tripdata_{year}") for year in years
    )
    files = select_trip_files(list_landing_files(spark, landing), [YELLOW.name]).filter(
        matches_year
    )
    report = validate_trip_files(files, strict=False)
    source_trips = read_trip_files(
        files, report, delivered=resolve_source_columns(report), zero_fill=True
    )
    trips = to_raw_schema(
        add_year(source_trips).filter(F.col("year").isin(list(years))), YELLOW
    )
    if trips.isEmpty():
        report_skipped(
            skipped_files(report), f"{resolve_output_dir(spark)}/skipped_files"
        )
        log.warning("%s has no usable yellow file; nothing is written", landing)
        return trips
    output = resolve_output_dir(spark, output_dir)
    report_skipped(skipped_files(report), f"{output}/skipped_files")
    table_path = f"{output}/{YELLOW_LENIENT}"
    return overwrite_partitions(
        trips, table_path, ["year"], LENIENT_ROW_GROUP_ROWS, year=years
    )


def stream_ingest_new_files(
    spark: SparkSession,
    landing: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally ingest files that have landed since the last run into the curated table.

    Writes ``trips``, and each file's status to ``files``. Every poll of the landing directory also
    retries unreadable files, in case they were redelivered. Returns trip and source file counts
    per service and year for the whole table.
    """
    output = resolve_output_dir(spark, output_dir)
    run_incremental_ingest(spark, landing, output, files_per_batch, every)
    return curated.table_totals(spark, output)


def read_trip_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Read the plain and gzipped CSV trip exports into typed rows."""
    return text_files.read_trip_exports(list_landing_files(spark, landing))


def read_poi_lists(
    spark: SparkSession, landing: str, output_dir: str | None = None
) -> DataFrame:
    """Read the point-of-interest files, tolerating inconsistent layouts.

    Files without coordinates are logged as errors and reported in ``skipped_files``.
    """
    files = list_landing_files(spark, landing)
    report_path = f"{resolve_output_dir(spark, output_dir)}/skipped_files"
    report_skipped(
        text_files.lists_without_coordinates(files), report_path, logging.ERROR
    )
    return text_files.read_site_lists(files)
