"""Jobs that enrich trips with holidays, weather and points of interest (POIs).

The lookup tables are small, so trips are read, joined and written without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.times import in_years
from curbside.functions.values import any_of, column_named
from curbside.operators import enrich
from curbside.operators.quality import clean_trips
from curbside.operators.schema import (
    add_date,
    add_year,
    canonicalize,
    raw_column_mapping,
    union_all,
)
from curbside.plans.ingest import filter_trips_to_curate
from curbside.plans.landing import load_yellow_files
from curbside.plans.zones import zone_poi_lookup
from curbside.services import ALL_SERVICES, SERVICES, YELLOW, Service, get_services
from curbside.sources.parquet_tables import BY_SERVICE_AND_YEAR, overwrite_partitions
from curbside.sources.tables import (
    YELLOW_ENRICHED,
    YELLOW_LENIENT,
    for_each_service,
    load_raw,
    load_table,
    load_trips,
    load_yellow,
    read_raw,
    scan_sound_files,
)
from curbside.sources.trip_files import ADDED_COLUMNS, source_column_name
from curbside.workspace import resolve_output_dir, run_concurrently

log = logging.getLogger(__name__)

WEATHER_YEARS = tuple(range(2016, 2025))
PREVIEW_ROWS = 5

_TIMES = ("pickup_ts", "dropoff_ts")
_ZONES = ("pulocationid", "dolocationid")
_CALENDAR = ("pickup_date", "is_holiday", "holiday_name")


def _add_holidays_and_weather(
    trips: DataFrame,
    data_dir: str,
    columns: Sequence[str] = enrich.WEATHER_COLUMNS,
    fill: Mapping[str, float] | None = None,
) -> DataFrame:
    spark = trips.sparkSession
    with_holidays = enrich.add_holidays(
        add_date(trips), load_table(spark, data_dir, "holiday_dates")
    )
    return enrich.add_weather(
        with_holidays, load_table(spark, data_dir, "daily_weather"), columns, fill
    )


def _load_trips_from_valid_files(
    spark: SparkSession,
    data_dir: str,
    output: str,
    years: Mapping[str, Sequence[int] | None],
    deep_check: bool,
) -> dict[str, DataFrame]:
    """Load each service's trips for the given years, or for all years if none are given.

    Invalid files are reported in ``skipped_files``. Validation results are saved to
    ``checked_files``, so later runs only validate new and modified files.
    """

    def load_service(service: Service) -> DataFrame:
        report_path = f"{output}/skipped_files/service={service.name}"
        service_years = years[service.name]
        checked_files_path = f"{output}/checked_files/service={service.name}"
        reader = partial(
            scan_sound_files,
            deep=deep_check,
            report_to=report_path,
            ledger=checked_files_path,
        )
        trips = add_year(
            canonicalize(
                load_raw(spark, data_dir, service, service_years, reader), service
            )
        )
        pickup = F.col("pickup_ts")
        return trips.filter(
            in_years(pickup, service_years) if service_years else pickup.isNotNull()
        )

    return for_each_service(
        spark, list(years), load_service, output, tolerated=(FileNotFoundError,)
    )


def enrich_yellow_holiday_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = WEATHER_YEARS,
) -> DataFrame:
    """Add holidays, temperature and precipitation to yellow trips, overwriting only ``years``."""
    table_path = f"{resolve_output_dir(spark, output_dir)}/{YELLOW_ENRICHED}"
    trips = add_year(load_yellow(spark, data_dir, years))
    enriched = _add_holidays_and_weather(trips, data_dir, enrich.TEMPERATURE_AND_RAIN)
    return overwrite_partitions(enriched, table_path, ["year"], year=years).select(
        "year", *_TIMES, *_ZONES, *_CALENDAR, *enrich.TEMPERATURE_AND_RAIN
    )


def enrich_services_holiday_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
    years: Sequence[int] | None = None,
    deep_check: bool = True,
) -> DataFrame:
    """Add holidays and all weather columns, filling missing temperature and precipitation.

    Overwrites the ``trips`` partitions for the given services and years (by default, all years of
    each service). Invalid input files are reported in ``skipped_files``.
    """
    for spec in get_services(services):
        if unsupported_years := sorted(set(years or ()) - set(spec.years)):
            raise ValueError(
                f"{spec.name} has {spec.years[0]} to {spec.years[-1]}, not {unsupported_years}"
            )
    output = resolve_output_dir(spark, output_dir)
    years_by_service = {
        service: years or SERVICES[service].years for service in services
    }
    trips_by_service = _load_trips_from_valid_files(
        spark, data_dir, output, years_by_service, deep_check
    )
    enriched = _add_holidays_and_weather(
        union_all(trips_by_service.values()), data_dir, fill=enrich.WEATHER_FILL_VALUES
    )

    def write_service(service: str) -> DataFrame:
        service_trips = enriched.filter(F.col("service") == service).drop("service")
        table_path = f"{output}/trips/service={service}"
        stored = overwrite_partitions(
            service_trips, table_path, ["year"], year=years_by_service[service]
        )
        return stored.withColumn("service", F.lit(service))

    written = union_all(run_concurrently(spark, write_service, trips_by_service))
    return written.select(
        "service", "year", *_TIMES, *_CALENDAR, *enrich.WEATHER_COLUMNS
    )


def enrich_poi_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
    sites: str | None = None,
    shapes: str | None = None,
    deep_check: bool = True,
) -> DataFrame:
    """Flag each trip with the POI categories in its pickup and dropoff zones.

    ``sites`` and ``shapes`` are the paths of the POI and zone shape tables, if they are not in
    ``data_dir``. Invalid input files are reported in ``skipped_files``.
    """
    lookup = zone_poi_lookup(spark, data_dir, sites, shapes)
    output = resolve_output_dir(spark, output_dir)
    trips_by_service = _load_trips_from_valid_files(
        spark, data_dir, output, dict.fromkeys(services), deep_check
    )
    table_path = f"{output}/trips"
    flagged = enrich.add_poi_flags(union_all(trips_by_service.values()), lookup)
    return overwrite_partitions(
        flagged, table_path, BY_SERVICE_AND_YEAR, service=trips_by_service
    ).select("service", "year", "pickup_ts", *_ZONES, *enrich.POI_FLAGS)


def enrich_stored_yellow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    years: Sequence[int] = WEATHER_YEARS,
) -> DataFrame:
    """Enrich ``yellow_lenient`` trips with holidays, temperature, precipitation and POI flags.

    Reads the given years and overwrites the matching partitions of ``yellow_enriched``; no other
    year is read or modified. Both tables are in ``output_dir``; the lookups are in ``data_dir``.
    """
    output = resolve_output_dir(spark, output_dir)
    stored = read_raw(spark, f"{output}/{YELLOW_LENIENT}", YELLOW, years)
    enriched = _enrich_yellow(stored, data_dir)
    return overwrite_partitions(
        enriched, f"{output}/{YELLOW_ENRICHED}", ["year"], year=years
    )


def _enrich_yellow(raw: DataFrame, data_dir: str) -> DataFrame:
    trips = add_year(canonicalize(raw, YELLOW))
    trips = _add_holidays_and_weather(trips, data_dir, enrich.TEMPERATURE_AND_RAIN)
    return enrich.add_poi_flags(trips, zone_poi_lookup(raw.sparkSession, data_dir))


def load_and_enrich_yellow_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    years: Sequence[int] = WEATHER_YEARS,
) -> DataFrame:
    """Run ``load_yellow_files`` and ``enrich_stored_yellow`` to prepare the report inputs.

    ``landing`` is the source file directory and defaults to ``data_dir``. ``extra_columns`` lists
    each trip's non-null columns outside the standard schema.
    """
    output = resolve_output_dir(spark, output_dir)
    raw = load_yellow_files(spark, landing or data_dir, output)
    if raw.filter(F.col("year").isin(list(years))).isEmpty():
        trips = _enrich_yellow(raw.limit(0), data_dir)
    else:
        trips = enrich_stored_yellow(spark, data_dir, output, years)
    standard_columns = {
        *raw_column_mapping(YELLOW).values(),
        *ADDED_COLUMNS,
        "source_file",
    }
    extra_name_exprs = [
        F.when(column_named(name).isNotNull(), source_column_name(name))
        for name in raw.columns
        if name not in standard_columns
    ]
    extra_columns = F.sort_array(
        F.array_distinct(
            F.array_compact(F.array(*extra_name_exprs).cast("array<string>"))
        )
    )
    return trips.select(
        *("file_path", "year", *_TIMES, *_ZONES, "passenger_count", "trip_distance"),
        *("fare_amount", "tip_amount", "total_amount", "congestion_surcharge"),
        extra_columns.alias("extra_columns"),
        *(*_CALENDAR, *enrich.TEMPERATURE_AND_RAIN, *enrich.POI_FLAGS),
    )


def curate_and_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[str] = ALL_SERVICES,
) -> DataFrame:
    """Clean raw trips and add holidays, weather and POI flags in one pass; summarize the output."""
    table_path = f"{resolve_output_dir(spark, output_dir)}/trips"
    trips = add_year(
        clean_trips(filter_trips_to_curate(load_trips(spark, data_dir, services)))
    )
    lookup = zone_poi_lookup(spark, data_dir)
    enriched = enrich.add_poi_flags(_add_holidays_and_weather(trips, data_dir), lookup)

    def count_poi_trips(suffix: str) -> Column:
        return F.count_if(
            any_of(F.col(flag) for flag in enrich.POI_FLAGS if flag.endswith(suffix))
        )

    return (
        overwrite_partitions(
            enriched, table_path, BY_SERVICE_AND_YEAR, service=services
        )
        .groupBy(*BY_SERVICE_AND_YEAR)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if("is_holiday").alias("holiday_trips"),
            F.count_if(F.col("avg_temp_c").isNull()).alias("trips_without_temp"),
            F.avg("avg_temp_c").alias("avg_temp_c"),
            count_poi_trips("_p").alias("poi_pickups"),
            count_poi_trips("_d").alias("poi_dropoffs"),
        )
    )


def _weather_coverage(trips: DataFrame) -> DataFrame:
    return trips.groupBy("is_holiday").agg(
        F.count("*").alias("trip_count"),
        F.count("avg_temp_c").alias("temp_count"),
        F.count("precip_mm").alias("precip_count"),
    )


def check_enriched_table(
    spark: SparkSession, table: str, output_dir: str | None = None
) -> DataFrame:
    """Log a stored table's schema and first rows, and return trip counts and weather coverage.

    Invalid files are reported in ``skipped_files``.
    """
    report_path = f"{resolve_output_dir(spark, output_dir)}/skipped_files"
    trips = scan_sound_files(spark, table, report_to=report_path)
    log.info("%s has the columns %s", table, trips.schema.simpleString())
    for row in trips.take(PREVIEW_ROWS):
        log.info("%s", row)
    return _weather_coverage(trips)


def enriched_table_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the yellow trips, then read the output table back and check it."""
    output = resolve_output_dir(spark, output_dir)
    enriched = enrich_yellow_holiday_weather(spark, data_dir, output)
    if enriched.isEmpty():
        log.warning("%s has no yellow trips to enrich", data_dir)
        return _weather_coverage(enriched)
    return check_enriched_table(spark, f"{output}/{YELLOW_ENRICHED}", output)
