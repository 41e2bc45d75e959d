"""Load input tables from a data directory, each a file or directory named ``<name>.parquet``.

A service without a raw table falls back to the curated ``trips`` table written by the ingest jobs;
yellow can also fall back to ``yellow_lenient`` or ``yellow_enriched``. This lets any downstream
batch job use the ingest output as its data directory. ``year=`` partitions refer to pickup year.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.file_names import extract_service
from curbside.functions.times import in_years
from curbside.operators.schema import (
    TRIP_COLUMNS,
    to_raw_schema,
    canonicalize,
    to_ddl,
    lowercase_columns,
    union_all,
)
from curbside.services import ALL_SERVICES, SERVICES, YELLOW, Service, get_services
from curbside.sources import storage
from curbside.sources.audit import VALID, get_file_statuses, report_skipped
from curbside.sources.csv_tables import read_csv
from curbside.sources.files import (
    filter_data_files,
    list_files,
    list_archived_files,
    relative_file_path,
)
from curbside.sources.parquet_tables import read_folders, read_table
from curbside.workspace import (
    JOB_ERRORS,
    ExceptionTypes,
    Result,
    run_skipping_failures,
    resolve_output_dir,
    run_concurrently,
)

CURATED_TRIPS = "trips"
YELLOW_LENIENT = "yellow_lenient"
YELLOW_ENRICHED = "yellow_enriched"
LANDING_ARCHIVE = "landing_files"

# Reads a table, given a session, the table path and the top-level directories to include.
Reader = Callable[[SparkSession, str, Sequence[str]], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Load a named table with its source schema from ``data_dir``, or from ``path`` if given.

    Lookup tables may also be stored as ``<name>.csv`` with a header.
    """
    if path is None:
        path = table_path(data_dir, name)
        csv_path = path.removesuffix(".parquet") + ".csv"
        if not storage.exists(spark, path) and storage.exists(spark, csv_path):
            path = csv_path
    if path.endswith(".csv"):
        return lowercase_columns(read_csv(spark, path))
    return read_table(spark, path)


def load_raw(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    years: Sequence[int] | None = None,
    reader: Reader = read_folders,
) -> DataFrame:
    """Load a service's trips with raw column names, pruning any year partitions to ``years``."""
    data_dir = data_dir.rstrip("/")
    raw_path = table_path(data_dir, service.table)
    curated_path = f"{data_dir}/{CURATED_TRIPS}"
    if storage.exists(spark, raw_path):
        return read_raw(spark, raw_path, service, years, reader)
    fallback_paths = [f"{curated_path}/service={service.name}"]
    if service == YELLOW:
        fallback_paths += [
            f"{data_dir}/{YELLOW_LENIENT}",
            f"{data_dir}/{YELLOW_ENRICHED}",
        ]
    for path in fallback_paths:
        if storage.find(spark, path, "year=*", limit=1):
            return read_raw(spark, path, service, years, reader)
    return (
        _empty_raw_trips(spark, service)
        if storage.exists(spark, curated_path)
        else reader(spark, raw_path, [""])
    )


def read_raw(
    spark: SparkSession,
    path: str,
    service: Service,
    years: Sequence[int] | None = None,
    reader: Reader = read_folders,
) -> DataFrame:
    """Read a service's trips from a raw or ingested table, using raw column names.

    If ``source_file`` is missing, it is set to the monthly file's name, or null for other files.
    """
    year_partitions = [
        folder.rpartition("/")[2] for folder in storage.find(spark, path, "year=*")
    ]
    if not year_partitions or years is None:
        trips = reader(spark, path, [""])
    elif selected_partitions := sorted(
        {f"year={year}" for year in years}.intersection(year_partitions)
    ):
        trips = reader(spark, path, selected_partitions).filter(
            F.col("year").isin(list(years))
        )
    else:
        return _empty_raw_trips(spark, service)
    if "source_file" not in map(str.lower, trips.columns):
        file_name = F.col("_metadata.file_name")
        trips = trips.withColumn(
            "source_file", F.when(extract_service(file_name).isNotNull(), file_name)
        )
    trips = trips.drop("year") if year_partitions else trips
    return (
        to_raw_schema(trips, service)
        if "has_passenger_count" in trips.columns
        else trips
    )


def _empty_raw_trips(spark: SparkSession, service: Service) -> DataFrame:
    return to_raw_schema(
        spark.createDataFrame([], to_ddl(TRIP_COLUMNS)).limit(0), service
    )


def load_trips(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[str] = ALL_SERVICES,
    years: Sequence[int] | None = None,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Load trips for ``services`` in the canonical schema, optionally filtered by pickup year."""

    def load_service(service: Service) -> DataFrame:
        return canonicalize(load_raw(spark, data_dir, service, years), service, fill)

    trips = union_all(run_concurrently(spark, load_service, get_services(services)))
    return trips if years is None else trips.filter(in_years(F.col("pickup_ts"), years))


def load_yellow(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Load yellow trips in the canonical schema."""
    return load_trips(spark, data_dir, [YELLOW.name], years)


def scan_sound_files(
    spark: SparkSession,
    path: str,
    folders: Sequence[str] = ("",),
    deep: bool = True,
    report_to: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Read a table or selected ``folders``, skipping empty and corrupt files entirely.

    Skipped files are listed in the ``report_to`` table. ``deep`` detects corrupt data in files with
    a valid footer, at the cost of an extra decoding pass over files not yet cached in ``ledger``.
    """
    files = filter_data_files(list_files(spark, path, folders))
    statuses = get_file_statuses(files, deep, ledger)
    is_valid = F.col("status") == VALID
    skipped_df = report_skipped(
        statuses.filter(~is_valid), resolve_output_dir(spark, report_to)
    )
    if statuses.filter(is_valid).isEmpty():
        raise FileNotFoundError(f"no readable Parquet file in {path}")
    # Ignore corruption only for schema inference; a read error on a valid file must fail the job.
    schema = read_folders(spark, path, folders, ignoreCorruptFiles=True).schema
    df = read_folders(spark, path, folders, schema)
    # Spark pushes path filters down to the file listing, so skipped files are never opened.
    location = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    skipped_paths = [row.file_path for row in skipped_df.collect()]
    return (
        df.filter(~relative_file_path(spark, path, location).isin(skipped_paths))
        if skipped_paths
        else df
    )


def has_landing_archive(spark: SparkSession, landing_dir: str) -> bool:
    """Return whether a landing directory contains a ``landing_files`` archive table."""
    return storage.exists(spark, table_path(landing_dir, LANDING_ARCHIVE))


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List files from the ``landing_files`` archive if present, otherwise from the directory tree."""
    if has_landing_archive(spark, landing_dir):
        return list_archived_files(load_table(spark, landing_dir, LANDING_ARCHIVE))
    return list_files(spark, landing_dir)


def for_each_service(
    spark: SparkSession,
    services: Sequence[str],
    job: Callable[[Service], Result],
    output_dir: str,
    tolerated: ExceptionTypes = JOB_ERRORS,
) -> dict[str, Result]:
    """Run ``job`` concurrently for each service, recording failures in ``output_dir/left_out``."""
    names = [service.name for service in get_services(services)]
    report_path = f"{output_dir}/left_out"
    return run_skipping_failures(
        spark, lambda name: job(SERVICES[name]), names, tolerated, report_path
    )
