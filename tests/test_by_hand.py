"""Market, period, data quality and holiday tests with hand-computed results for synthetic trips."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from curbside.plans import days, market, periods, quality
from tests import odd_data
from tests.comparison import assert_same_rows

JULY_4 = date(2020, 7, 4)
JULY_5 = date(2020, 7, 5)
CHRISTMAS = date(2020, 12, 25)
AMOUNT_COLUMNS = (
    "ratecodeid",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "congestion_surcharge",
)


def trips(service: str, pickups: list[tuple[date, int]], **columns) -> pa.Table:
    pickup_times = [
        datetime(day.year, day.month, day.day, hour) for day, hour in pickups
    ]
    return pa.table(
        {
            "source_file": [f"{service}_tripdata_2020-07.parquet"] * len(pickup_times),
            "pickup_datetime": pickup_times,
            "dropoff_datetime": [
                pickup + timedelta(minutes=9) for pickup in pickup_times
            ],
            **columns,
        }
    )


@pytest.fixture(scope="module")
def city(tmp_path_factory) -> str:
    amounts = [
        (1, 10.0, 2.0, 12.0, 2.5),
        (1, -5.0, 600.0, 20.0, None),
        (2, 52.0, -1.0, 60.0, 0.5),
        (99, 8.0, 0.0, None, 0.0),
    ]
    yellow_pickups = [(JULY_4, 8), (JULY_4, 8), (JULY_5, 8), (CHRISTMAS, 23)]
    licences = ["HV0003", "HV0003", "HV0003", "HV0005", "HV0002", "hv0003", "HV0004"]
    tables = {
        "yellow_trips": trips(
            "yellow",
            yellow_pickups,
            passenger_count=[1.0, None, None, 7.0],
            **dict(zip(AMOUNT_COLUMNS, zip(*amounts))),
        ),
        "green_trips": trips("green", [(JULY_4, 1)]),
        "fhv_trips": trips("fhv", [(JULY_4, 1)]),
        "fhvhv_trips": trips(
            "fhvhv", [(JULY_4, 1)] * 6 + [(JULY_5, 1)], hvfhs_license_num=licences
        ),
        "holiday_dates": pa.table(
            {"holiday_date": [JULY_4, CHRISTMAS], "holiday_name": ["J", "C"]}
        ),
    }
    return odd_data.write_tables(tmp_path_factory.mktemp("city"), tables)


def test_market_shares_exclude_fhv_trips_and_unknown_licences(spark, city):
    daily_shares = market.daily_market_share(spark, city)
    assert_same_rows(
        daily_shares.select(
            "pickup_date", "total", "yellow_share", "uber_share", "fhvhv_total_share"
        ),
        [
            (JULY_4, 8, 2 / 8, 3 / 8, 5 / 8),
            (JULY_5, 2, 0.5, 0.0, 0.5),
            (CHRISTMAS, 1, 1.0, 0.0, 0.0),
        ],
    )
    assert_same_rows(
        market.monthly_market_share(spark, city),
        [
            (date(2020, 7, 1), 10, 0.3, 0.1, 0.1, 0.3, 0.1, 0.1),
            (date(2020, 12, 1), 1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    totals = {"yellow": 4, "green": 1, "juno": 1, "uber": 3, "via": 1, "lyft": 1}
    expected = [(2020, *total) for total in totals.items()]
    assert_same_rows(market.yearly_operator_trips(spark, city), expected)


def test_period_tables_skip_nulls_floor_negative_amounts_and_cap_tips(spark, city):
    assert_same_rows(
        periods.trips_by_hour(spark, city).drop("period"), [(8, 3), (23, 1)]
    )
    assert_same_rows(
        periods.congestion_by_hour(spark, city).drop("period"), [(8, 1.5), (23, 0.0)]
    )
    fares = periods.fare_by_rate_code(spark, city).drop("period")
    assert_same_rows(fares, [(1, "Standard", 16.0), (2, "JFK", 60.0)])
    revenue = periods.revenue_composition(spark, city)
    assert_same_rows(
        revenue.select("pickup_month", "fare_amount", "tip_amount", "airport_fee"),
        [("2020-07", 62.0, 502.0, 0.0), ("2020-12", 8.0, 0.0, 0.0)],
    )


def test_top_issues_are_ranked_by_rate_then_name(spark, city):
    top_issues = (
        quality.top_issues(spark, city).filter("service = 'yellow'").drop("service")
    )
    expected = [("missing_passenger_count", 0.5), ("extreme_passenger_count", 0.25)]
    expected += [
        ("negative_fare", 0.25),
        ("negative_tip", 0.25),
        ("dropoff_before_pickup", 0.0),
    ]
    assert_same_rows(
        top_issues, [(rank, *issue) for rank, issue in enumerate(expected, 1)]
    )


def test_top_holidays_are_ranked_by_trip_count(spark, city):
    top_holidays = days.top_holidays(spark, city).select(
        "year", "place", "holiday_name", "trip_count"
    )
    assert_same_rows(top_holidays, [(2020, 1, "J", 2), (2020, 2, "C", 1)])
