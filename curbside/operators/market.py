"""Market share of street taxis and app-based operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.values import lookup_value, sum_or_zero
from curbside.operators.quality import is_clean
from curbside.operators.schema import add_date

MARKET_SERVICES = ("yellow", "green", "fhvhv")
STREET_OPERATORS = ("yellow", "green")

# App-based operators, keyed by licence number.
APP_OPERATORS = {"HV0002": "juno", "HV0003": "uber", "HV0004": "via", "HV0005": "lyft"}

OPERATORS = (*STREET_OPERATORS, *APP_OPERATORS.values())
DAILY_KEYS = ("pickup_date", "service_type", "hvfhs_license_num")


def _operator() -> Column:
    service = F.col("service_type")
    app_operator = lookup_value(F.col("hvfhs_license_num"), APP_OPERATORS)
    return F.when(service.isin(*STREET_OPERATORS), service).otherwise(app_operator)


def count_daily_trips(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per day, service and licence, using an empty string for missing licences."""
    licence = F.when(F.col("service") == "fhvhv", F.col("hvfhs_license_num"))
    return (
        add_date(trips.filter(F.col("pickup_ts").isNotNull()))
        .groupBy(
            "pickup_date",
            F.col("service").alias("service_type"),
            F.coalesce(licence, F.lit("")).alias("hvfhs_license_num"),
        )
        .agg(F.count("*").alias("trips"))
    )


def operator_trips(daily: DataFrame, group_col: Column | str) -> DataFrame:
    """Sum trips by ``group_col`` into one column per operator, plus ``fhvhv_total`` and ``total``.

    Trips with an unknown licence are excluded from every column, including the totals.
    """

    def sum_trips(*operators: str) -> Column:
        return sum_or_zero(
            F.when(F.col("operator_name").isin(*operators), F.col("trips"))
        )

    return (
        daily.withColumn("operator_name", _operator())
        .groupBy(group_col)
        .agg(
            *(sum_trips(operator).alias(operator) for operator in OPERATORS),
            sum_trips(*APP_OPERATORS.values()).alias("fhvhv_total"),
            sum_trips(*OPERATORS).alias("total"),
        )
    )


def _share_columns(columns: Sequence[str]) -> list[Column]:
    return [
        F.try_divide(column, "total").alias(f"{column}_share") for column in columns
    ]


def daily_shares(daily: DataFrame) -> DataFrame:
    """Compute each operator's daily trip count and market share."""
    return operator_trips(daily, "pickup_date").select(
        "*", *_share_columns([*OPERATORS, "fhvhv_total"])
    )


def monthly_shares(daily: DataFrame) -> DataFrame:
    """Compute each operator's monthly market share as a ratio of monthly sums."""
    month = F.trunc("pickup_date", "month").alias("month_start")
    return operator_trips(daily, month).select(
        "month_start", "total", *_share_columns(OPERATORS)
    )


def yearly_totals(daily: DataFrame) -> DataFrame:
    """Sum trips per year and operator, including operators with zero trips."""
    yearly = operator_trips(daily, F.year("pickup_date").alias("year"))
    return yearly.unpivot("year", list(OPERATORS), "operator_name", "trips")


def app_share_around(
    daily: DataFrame, since: date, start: date, end: date
) -> DataFrame:
    """Return the daily app-based share from ``since``, flagging ``start``-``end`` as lockdown."""
    pickup_date = F.col("pickup_date")
    return daily_shares(daily.filter(pickup_date >= since)).select(
        pickup_date,
        "fhvhv_total_share",
        pickup_date.between(start, end).alias("in_lockdown"),
    )


def raw_and_clean_shares(trips: DataFrame) -> DataFrame:
    """Compute each operator's yearly trips and share before and after cleaning, in one pass."""
    year_window = Window.partitionBy("year")
    shares = {
        f"{kind}_share": F.try_divide(
            f"{kind}_trips", F.sum(f"{kind}_trips").over(year_window)
        )
        for kind in ("raw", "clean")
    }
    return (
        trips.filter(F.col("pickup_ts").isNotNull())
        .withColumn("service_type", F.col("service"))
        .groupBy(F.year("pickup_ts").alias("year"), _operator().alias("operator_name"))
        .agg(
            F.count("*").alias("raw_trips"), F.count_if(is_clean()).alias("clean_trips")
        )
        .filter(F.col("operator_name").isNotNull())
        .withColumns(shares)
    )
