"""Ingest source files into the curated ``trips`` table, partitioned by service and year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.file_names import file_name
from curbside.functions.values import column_named
from curbside.operators.quality import clean_trips
from curbside.operators.schema import add_year
from curbside.services import ALL_SERVICES
from curbside.sources import storage
from curbside.sources.audit import log_skipped
from curbside.sources.parquet_tables import (
    BY_SERVICE_AND_YEAR,
    read_table,
    overwrite_partitions,
    save_table,
    get_stored_types,
)
from curbside.sources.tables import CURATED_TRIPS
from curbside.sources.trip_files import (
    INGESTED,
    SourceColumn,
    resolve_source_columns,
    read_trip_files,
    skipped_files,
    validate_trip_files,
)

_NUMBER_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class IngestResult:
    """An ingest's stored trips, source columns, validation report and per-file statuses."""

    trips: DataFrame
    columns: list[SourceColumn]
    report: DataFrame
    outcomes: DataFrame


def overwrite_services(
    files: DataFrame, output_dir: str, strict: bool = True
) -> IngestResult:
    """Overwrite each service that has usable input trips, and write the ``files`` status table."""
    spark = files.sparkSession
    table_path = f"{output_dir}/{CURATED_TRIPS}"
    report = validate_trip_files(files, strict)
    ingested_services = (
        report.filter(F.col("status") == INGESTED)
        .agg(F.collect_set("service"))
        .first()[0]
    )
    unchanged_services = set(ALL_SERVICES) - set(ingested_services)
    columns = resolve_source_columns(
        report, get_stored_types(spark, table_path, unchanged_services)
    )
    trips = add_year(read_trip_files(files, report, delivered=columns))
    trips = clean_trips(trips) if strict else trips
    stored_trips = overwrite_partitions(
        trips, table_path, BY_SERVICE_AND_YEAR, service=ingested_services
    )
    return IngestResult(
        stored_trips,
        columns,
        report,
        _save_file_statuses(report, stored_trips, f"{output_dir}/files"),
    )


def is_file_for_month(month: str) -> Column:
    """Match each ``service``'s ``file_path`` for ``month``. The suffix filter is pushed down."""
    suffix = f"_tripdata_{month}.parquet"
    path = F.col("file_path")
    return path.endswith(suffix) & (
        file_name(path) == F.concat("service", F.lit(suffix))
    )


def append_month(files: DataFrame, output_dir: str, month: str) -> DataFrame:
    """Idempotently append the cleaned trips from a month's files and return per-file statuses.

    Trips are compared with the table as a multiset, including the file path, so a retry after a
    partial write appends exactly the missing rows. Only this month's data is shuffled.
    """
    spark = files.sparkSession
    table_path = f"{output_dir}/{CURATED_TRIPS}"
    if storage.find(spark, table_path, "service=*/year=*/batch_id=*", limit=1):
        raise ValueError(
            f"{table_path} is written by a stream, which adds new files by itself"
        )
    files = files.filter(is_file_for_month(month))
    report = validate_trip_files(files, strict=True)
    columns = resolve_source_columns(
        report, get_stored_types(spark, table_path, ALL_SERVICES)
    )
    trips = clean_trips(add_year(read_trip_files(files, report, delivered=columns)))

    def read_stored_trips() -> DataFrame:
        month_df = read_table(spark, table_path, trips.schema).filter(
            is_file_for_month(month)
        )
        return month_df.select(*map(column_named, trips.columns))

    trips.exceptAll(read_stored_trips()).write.partitionBy(
        *BY_SERVICE_AND_YEAR
    ).parquet(table_path, mode="append")
    return _save_file_statuses(
        report, read_stored_trips(), f"{output_dir}/added_files/month={month}"
    )


def _save_file_statuses(
    report: DataFrame, stored_trips: DataFrame, path: str
) -> DataFrame:
    row_counts = stored_trips.groupBy("file_path").agg(F.count("*").alias("rows_kept"))
    statuses = save_table(
        report.drop("columns").join(row_counts, "file_path", "left").na.fill(0), path
    )
    log_skipped(skipped_files(statuses), path)
    return statuses


def table_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count trips and distinct source files by service and year."""
    return (
        read_table(
            spark,
            f"{output_dir}/{CURATED_TRIPS}",
            "file_path string, service string, year int",
        )
        .groupBy(*BY_SERVICE_AND_YEAR)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("file_path").alias("file_count"),
        )
    )


def column_coverage(ingest: IngestResult) -> DataFrame:
    """Compute the non-null count and sum of each source column present for a service and year."""

    def build_stats(column: SourceColumn) -> Column:
        values = column_named(column.stored_as)
        numeric_values = values if column.data_type in _NUMBER_TYPES else F.lit(None)
        return F.struct(
            F.lit(column.service),
            F.lit(column.name),
            F.count(values),
            F.sum(numeric_values.cast("double")),
        )

    stats_type = "array<struct<owner string, column_name string, filled_count long, value_sum double>>"
    column_stats = (
        F.array(*map(build_stats, ingest.columns)).cast(stats_type).alias("columns")
    )
    stats_df = (
        ingest.trips.groupBy(*BY_SERVICE_AND_YEAR)
        .agg(F.count("*").alias("trip_count"), column_stats)
        .select("*", F.inline("columns"))
        .filter(F.col("owner") == F.col("service"))
    )
    source_columns_df = (
        ingest.trips.select("file_path", "year")
        .distinct()
        .join(ingest.report, "file_path")
        .select(*BY_SERVICE_AND_YEAR, F.explode("columns.name").alias("column_name"))
        .distinct()
    )
    join_keys = [*BY_SERVICE_AND_YEAR, "column_name"]
    return stats_df.join(source_columns_df, join_keys).select(
        *join_keys, "trip_count", "filled_count", "value_sum"
    )
