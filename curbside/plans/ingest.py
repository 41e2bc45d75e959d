"""Jobs that ingest raw trips into partitioned tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.file_names import contains_loaded_year
from curbside.operators.quality import (
    clean_trips,
    count_cleaning_results,
    load_uncleaned_trips,
)
from curbside.operators.schema import (
    CORE_COLUMNS,
    add_time_parts,
    add_year,
    conform_to_schema,
    cast_raw_timestamps,
)
from curbside.services import ALL_SERVICES, YELLOW
from curbside.sources.csv_tables import write_report
from curbside.sources.parquet_tables import (
    BY_SERVICE_AND_YEAR,
    read_table,
    read_years,
    overwrite_partitions,
)
from curbside.sources.tables import YELLOW_LENIENT, load_raw, load_trips
from curbside.workspace import resolve_output_dir

log = logging.getLogger(__name__)

LENIENT_YEARS = tuple(range(2016, 2026))
LENIENT_ROW_GROUP_ROWS = 100_000


def unify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all four services' trips under canonical column names and add derived time columns."""
    trips = load_trips(spark, data_dir).select(
        "service", *CORE_COLUMNS, "hvfhs_license_num"
    )
    time_columns = ["year", "month", "pickup_hour", "pickup_date", "duration_seconds"]
    return add_time_parts(trips).select(*trips.columns, *time_columns)


def filter_trips_to_curate(trips: DataFrame) -> DataFrame:
    """Keep raw trips whose ``source_file`` is null or names a year ingested for their service."""
    source_file = F.col("source_file")
    return trips.filter(
        source_file.isNull() | contains_loaded_year(source_file, F.col("service"))
    )


def ingest_trips_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
    inclusive_years: bool = False,
) -> DataFrame:
    """Validate raw trips and write the valid rows, partitioned by service and year.

    Overwrites the ``trips`` partitions of each given service that has valid trips. Also writes
    ``cleaning_report`` with the number of rows read, kept and dropped per source file.
    """
    output = resolve_output_dir(spark, output_dir)
    raw = filter_trips_to_curate(load_trips(spark, data_dir, services))
    file_keys = ["service", "source_file"]
    # Count first, because writing the trips may overwrite the source table.
    counts = count_cleaning_results(raw, file_keys, inclusive_years).withColumnRenamed(
        "rows_in", "rows_read"
    )
    write_report(counts, f"{output}/cleaning_report", file_keys)
    valid_trips = add_year(clean_trips(raw, inclusive_years))
    curated = overwrite_partitions(
        valid_trips, f"{output}/trips", BY_SERVICE_AND_YEAR, service=services
    )
    return curated.select("service", "year", *CORE_COLUMNS)


def ingest_yellow_lenient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = LENIENT_YEARS,
) -> DataFrame:
    """Write uncleaned yellow trips partitioned by year, zero-filling missing numeric values."""
    trips = load_uncleaned_trips(
        load_raw(spark, data_dir, YELLOW, years), YELLOW, years
    )
    if trips.isEmpty():
        log.warning("%s has no usable yellow trips; nothing is written", data_dir)
    else:
        table_path = f"{resolve_output_dir(spark, output_dir)}/{YELLOW_LENIENT}"
        trips = overwrite_partitions(
            trips, table_path, ["year"], LENIENT_ROW_GROUP_ROWS, year=years
        )
    return trips.selectExpr("year", "* EXCEPT (year, source_file)")


def scan_year_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = tuple(range(2018, 2024)),
    columns: Sequence[str] = (YELLOW.pickup_column, "pulocationid", "fare_amount"),
) -> DataFrame:
    """Write yellow trips partitioned by pickup year, then read back the given years and columns."""
    table_path = f"{resolve_output_dir(spark, output_dir)}/yellow_by_year"
    pickup = F.col(YELLOW.pickup_column)
    raw = cast_raw_timestamps(load_raw(spark, data_dir, YELLOW), YELLOW)
    trips = raw.filter(pickup.isNotNull()).withColumn("year", F.year(pickup))
    overwrite_partitions(trips, table_path, ["year"])
    selected_trips = read_years(spark, table_path, years, columns, trips.schema)
    return conform_to_schema(selected_trips, dict(selected_trips.dtypes))


def _has_valid_timestamps() -> Column:
    return (F.col("dropoff_ts") > F.col("pickup_ts")).eqNullSafe(True)


def _count_invalid_times_per_partition(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*BY_SERVICE_AND_YEAR).agg(
        F.count("*").alias("trip_count"),
        F.count_if(~_has_valid_timestamps()).alias("bad_time_count"),
    )


def store_raw_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
) -> DataFrame:
    """Write all uncleaned trips with a pickup time to ``trips``, partitioned by service and year.

    Returns per-partition counts of all trips and of trips whose dropoff is not after their pickup.
    """
    table_path = f"{resolve_output_dir(spark, output_dir)}/trips"
    trips = add_year(
        load_trips(spark, data_dir, services).filter(F.col("pickup_ts").isNotNull())
    )
    stored = overwrite_partitions(
        trips, table_path, BY_SERVICE_AND_YEAR, service=services
    )
    return _count_invalid_times_per_partition(stored)


def rewrite_year_partition(
    spark: SparkSession, data_dir: str, output_dir: str, service: str, year: int
) -> DataFrame:
    """Overwrite one service/year partition of ``trips`` with raw trips that have valid timestamps.

    Other partitions are untouched. Returns the :func:`store_raw_trips` counts for the whole table.
    """
    table_path = f"{resolve_output_dir(spark, output_dir)}/trips"
    valid_trips = add_year(load_trips(spark, data_dir, [service], [year])).filter(
        _has_valid_timestamps()
    )
    overwrite_partitions(
        valid_trips, table_path, BY_SERVICE_AND_YEAR, service=[service], year=[year]
    )
    return _count_invalid_times_per_partition(
        read_table(spark, table_path, valid_trips.schema)
    )
