"""Market share analysis of app-based operators versus street-hail taxis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import market
from curbside.sources.csv_tables import write_reports
from curbside.sources.parquet_tables import save_table
from curbside.sources.tables import load_trips
from curbside.workspace import resolve_output_dir

# Start date for tracking app-based market share, and the lockdown date range (inclusive).
FOLLOWED_SINCE = date(2017, 1, 1)
LOCKDOWN = (date(2020, 3, 15), date(2021, 6, 15))


def _daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.count_daily_trips(load_trips(spark, data_dir, market.MARKET_SERVICES))


def daily_service_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count trips per day, service and license, and save the table sorted by date."""
    counts = _daily_counts(spark, data_dir).orderBy(*market.DAILY_KEYS)
    return save_table(
        counts, f"{resolve_output_dir(spark, output_dir)}/daily_service_trips"
    )


def daily_market_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each operator's share of daily trips.

    Saves the daily counts and uses them to write daily shares, monthly shares and yearly totals.
    """
    output = resolve_output_dir(spark, output_dir)
    counts = daily_service_trips(spark, data_dir, output)
    shares = market.daily_shares(counts)
    reports = {
        "daily_shares": (shares, ["pickup_date"]),
        "monthly_shares": (market.monthly_shares(counts), ["month_start"]),
        "yearly_totals": (market.yearly_totals(counts), ["year", "operator_name"]),
    }
    write_reports(spark, reports, output)
    return shares


def monthly_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's share of monthly trips."""
    return market.monthly_shares(_daily_counts(spark, data_dir))


def yearly_operator_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's trips per year."""
    return market.yearly_totals(_daily_counts(spark, data_dir))


def app_share_lockdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the app-based share of daily trips before, during and after the lockdown."""
    return market.app_share_around(
        _daily_counts(spark, data_dir), FOLLOWED_SINCE, *LOCKDOWN
    )


def clean_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's yearly market share between raw and cleaned trips."""
    return market.raw_and_clean_shares(
        load_trips(spark, data_dir, market.MARKET_SERVICES)
    )
