"""Export jobs and file format benchmarks."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.times import in_years
from curbside.functions.values import sum_or_zero
from curbside.operators.explore import hourly_fares
from curbside.operators.periods import Periods, label_periods, years_in_periods
from curbside.operators.schema import canonicalize, cast_raw_timestamps, union_all
from curbside.services import GREEN, YELLOW, get_services
from curbside.sources import storage
from curbside.sources.csv_tables import has_line_breaks, read_csv, write_csv
from curbside.sources.parquet_tables import read_table
from curbside.sources.tables import load_raw, load_yellow
from curbside.workspace import resolve_output_dir

log = logging.getLogger(__name__)

EXPORT_PERIODS = {
    "pre_pandemic": (2016, 2019),
    "during_pandemic": (2020, 2021),
    "post_pandemic": (2022, 2025),
}
TIMED_READS = 3


def _write_as(file_format: str, df: DataFrame, path: str) -> None:
    df.write.save(path, file_format, mode="overwrite")


def _read_orc(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).orc(storage.escape_glob(path))


def _format_handlers(df: DataFrame) -> dict[str, tuple[Callable, Callable]]:
    """Return a (writer, reader) pair for each file format, keyed by format name."""
    csv_reader = partial(read_csv, multi_line=has_line_breaks(df))
    return {
        "csv": (write_csv, csv_reader),
        "csv_gzip": (partial(write_csv, gzip=True), csv_reader),
        "parquet": (partial(_write_as, "parquet"), read_table),
        "orc": (partial(_write_as, "orc"), _read_orc),
    }


def export_period_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = EXPORT_PERIODS,
    single_file: bool = False,
) -> DataFrame:
    """Export yellow trips as CSV partitioned by period, and summarize the exported data."""
    path = f"{resolve_output_dir(spark, output_dir)}/export"
    pickup_column = YELLOW.pickup_column
    raw = cast_raw_timestamps(
        load_raw(spark, data_dir, YELLOW, years_in_periods(periods)), YELLOW
    )
    trips = label_periods(
        raw.withColumn("year", F.year(pickup_column)), periods, pickup_column
    )
    write_csv(trips, path, by=["period"], single_file=single_file)
    return (
        canonicalize(
            read_csv(spark, path, trips.schema, has_line_breaks(trips)), YELLOW
        )
        .groupBy("period", "year")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("dropoff_ts").alias("last_dropoff"),
            sum_or_zero("total_amount").alias("total_amount_sum"),
            F.count_if(F.col("total_amount").isNull()).alias("missing_totals"),
        )
    )


def _time_action(action: Callable[[], object]) -> float:
    start_time = time.perf_counter()
    action()
    return time.perf_counter() - start_time


def convert_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: str = GREEN.name,
    year: int = 2024,
) -> DataFrame:
    """Write a year of trips in four formats; report size, timings and validation stats for each."""
    output = resolve_output_dir(spark, output_dir)
    (spec,) = get_services([service])
    raw = cast_raw_timestamps(load_raw(spark, data_dir, spec, [year]), spec)
    trips = raw.filter(in_years(F.col(spec.pickup_column), [year]))
    handlers = _format_handlers(trips)

    def benchmark_format(file_format: str) -> DataFrame:
        writer, reader = handlers[file_format]
        path = f"{output}/{service}_{year}_{file_format}"
        write_seconds = _time_action(partial(writer, trips, path))
        converted = reader(spark, path, trips.schema)
        full_scan = converted.write.format("noop").mode("append").save
        metrics = {
            "size_mib": storage.size_bytes(spark, path) / 2**20,
            "write_seconds": write_seconds,
            "read_seconds": sum(_time_action(full_scan) for _ in range(TIMED_READS))
            / TIMED_READS,
        }
        log.info(
            "%s: %.2f MiB, written in %.2f s, read in %.2f s",
            file_format,
            *metrics.values(),
        )
        return canonicalize(converted, spec).agg(
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            sum_or_zero("fare_amount").alias("fare_sum"),
            F.count_if(F.col("passenger_count").isNull()).alias("missing_passengers"),
            F.max("dropoff_ts").alias("last_dropoff"),
            *(F.lit(value).alias(name) for name, value in metrics.items()),
        )

    return union_all(map(benchmark_format, handlers))


def hourly_fare_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2020
) -> DataFrame:
    """Compute a year's trip count and mean fare by pickup hour, from Parquet and from a CSV export.

    The CSV is written only if a complete export does not already exist.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/fares_{year}"
    fares = load_yellow(spark, data_dir, [year]).select("pickup_ts", "fare_amount")
    export = fares.withColumnRenamed("pickup_ts", YELLOW.pickup_column)
    if not storage.is_complete(spark, path):
        write_csv(export, path)
        storage.mark_complete(spark, path)
    csv_fares = read_csv(spark, path, export.schema, multi_line=False)
    fares_by_format = {"parquet": fares, "csv": csv_fares.toDF(*fares.columns)}
    combined = union_all(
        df.withColumn("source_format", F.lit(name))
        for name, df in fares_by_format.items()
    )
    return hourly_fares(combined, ["source_format"])
