"""Comparisons of yellow taxi trips before, during and after the pandemic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import periods as tables
from curbside.operators.enrich import add_holidays, add_weather
from curbside.operators.periods import PANDEMIC_PERIODS, Periods
from curbside.operators.quality import load_uncleaned_trips
from curbside.operators.schema import canonicalize
from curbside.plans.ingest import LENIENT_YEARS
from curbside.plans.zones import zone_area_centroid, zone_poi_lookup
from curbside.services import YELLOW
from curbside.sources.csv_tables import write_reports
from curbside.sources.tables import load_raw, load_table, load_yellow, read_raw
from curbside.workspace import resolve_output_dir


def _load_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_facts(
        load_yellow(spark, data_dir, tables.years_in_periods(PANDEMIC_PERIODS))
    )


def period_comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = PANDEMIC_PERIODS,
    trips: str | None = None,
) -> DataFrame:
    """Load yellow trips in lenient mode and write all period comparison reports as CSV.

    The trips are scanned once into two small aggregates that all reports derive from. Returns
    summary metrics per period. ``trips`` is an optional path to a previously ingested table, such
    as ``yellow_enriched``, to use as is instead of loading the raw trips.
    """
    if trips:
        raw = read_raw(spark, trips, YELLOW, tables.years_in_periods(periods))
    else:
        years = sorted({*LENIENT_YEARS, *tables.years_in_periods(periods)})
        raw = load_uncleaned_trips(
            load_raw(spark, data_dir, YELLOW, years), YELLOW, years
        )
    facts = tables.trip_facts(canonicalize(raw, YELLOW), periods)
    by_time, by_route = tables.summarise_facts(facts)
    holidays = load_table(spark, data_dir, "holiday_dates")
    weather = load_table(spark, data_dir, "daily_weather")
    zones = zone_area_centroid(spark, data_dir)
    poi_lookup = zone_poi_lookup(spark, data_dir)

    hourly_keys = ["period", "pickup_hour"]
    temperatures = tables.hourly_temperature_and_fare(by_time, weather)
    daily = add_weather(
        add_holidays(tables.daily_volume(by_time), holidays), weather, ["precip_mm"]
    )
    reports = {
        "hourly": (
            tables.hourly_profile(by_time).join(temperatures, hourly_keys),
            hourly_keys,
        ),
        "densities": (
            tables.zone_densities(by_route, zones, periods),
            ["period", "locationid"],
        ),
        "rate_codes": (tables.fares_by_rate(by_time), ["period", "avg_total_amount"]),
        "monthly_revenue": (tables.monthly_revenue(by_time), ["pickup_month"]),
        "daily": (daily, ["pickup_date"]),
        "poi_shares": (
            tables.poi_shares(by_route, poi_lookup),
            ["period", "trip_percent"],
        ),
    }
    write_reports(spark, reports, resolve_output_dir(spark, output_dir))
    return tables.period_totals(by_time, holidays, weather)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per period and pickup hour."""
    return tables.hourly_profile(_load_trip_facts(spark, data_dir)).drop(
        "avg_congestion_surcharge"
    )


def congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean congestion surcharge per period and pickup hour."""
    return tables.hourly_profile(_load_trip_facts(spark, data_dir)).drop("trip_count")


def hourly_temp_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature and mean total fare per period and pickup hour."""
    weather = load_table(spark, data_dir, "daily_weather")
    return tables.hourly_temperature_and_fare(
        _load_trip_facts(spark, data_dir), weather
    )


def fare_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total fare per period for each of the six rate codes."""
    return tables.fares_by_rate(_load_trip_facts(spark, data_dir))


def revenue_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fares, tips, tolls and surcharges."""
    return tables.monthly_revenue(_load_trip_facts(spark, data_dir))


def tip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tips per square kilometre by period and pickup zone."""
    densities = tables.zone_densities(
        _load_trip_facts(spark, data_dir), zone_area_centroid(spark, data_dir)
    )
    return densities.select(
        "period", "locationid", "total_tip", "area_km2", "tip_per_km2"
    )


def congestion_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion surcharges per square kilometre by period and pickup zone."""
    densities = tables.zone_densities(
        _load_trip_facts(spark, data_dir), zone_area_centroid(spark, data_dir)
    )
    return densities.select(
        "period", "locationid", "total_surcharge", "area_km2", "surcharge_per_km2"
    )


def daily_holiday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts with a holiday flag."""
    daily = tables.daily_volume(_load_trip_facts(spark, data_dir))
    return add_holidays(daily, load_table(spark, data_dir, "holiday_dates")).drop(
        "holiday_name"
    )


def daily_rain_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts joined with precipitation."""
    daily = tables.daily_volume(_load_trip_facts(spark, data_dir))
    return add_weather(
        daily, load_table(spark, data_dir, "daily_weather"), ["precip_mm"]
    )


def poi_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of trips that start or end in a zone containing each POI type."""
    return tables.poi_shares(
        _load_trip_facts(spark, data_dir), zone_poi_lookup(spark, data_dir)
    )
