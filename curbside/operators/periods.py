"""Tables that compare the years before, during and after the pandemic.

All tables are computed from facts with additive measures, so they give the same result for
trip-level facts as for any pre-aggregated summary that includes the required grouping keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import in_years
from curbside.functions.values import clip, lookup_value, sum_or_zero
from curbside.operators.enrich import (
    POI_FLAGS,
    add_holidays,
    add_poi_flags,
    add_weather,
)
from curbside.operators.schema import add_time_parts
from curbside.workspace import materialize

Periods = Mapping[str, tuple[int, int]]

# First and last pickup year of each period.
PANDEMIC_PERIODS = {
    "Pre-pandemic": (2016, 2019),
    "Pandemic": (2020, 2021),
    "Post-pandemic": (2022, 2025),
}

# Display label for each rate code.
RATE_LABELS = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/West.",
    5: "Negotiated",
    6: "Group Ride",
}

# Revenue components and the per-trip cap on tips.
REVENUE_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "improvement_surcharge",
    "airport_fee",
)
TIP_CAP = 500.0

TIME_KEYS = ("period", "pickup_date", "pickup_hour", "ratecodeid")
ROUTE_KEYS = ("period", "pulocationid", "dolocationid")
_KEYS = tuple(dict.fromkeys(TIME_KEYS + ROUTE_KEYS))


def years_in_periods(periods: Periods) -> list[int]:
    """Return the sorted, distinct years covered by the periods."""
    return sorted(
        {year for first, last in periods.values() for year in range(first, last + 1)}
    )


def label_periods(
    df: DataFrame,
    periods: Periods = PANDEMIC_PERIODS,
    timestamp_column: str = "pickup_ts",
    other: str | None = None,
) -> DataFrame:
    """Add ``period``; rows outside all periods are labelled ``other``, or dropped if it is None."""
    labels = [
        F.when(in_years(F.col(timestamp_column), range(first, last + 1)), name)
        for name, (first, last) in periods.items()
    ]
    if other is None:
        df = df.filter(in_years(F.col(timestamp_column), years_in_periods(periods)))
    return df.withColumn("period", F.coalesce(*labels, F.lit(other)))


def trip_facts(trips: DataFrame, periods: Periods = PANDEMIC_PERIODS) -> DataFrame:
    """Build one fact row per trip in the periods. Column pruning skips unused measures."""
    caps = {"tip_amount": TIP_CAP}
    measures = {
        "trips": F.lit(1),
        "tip_sum": clip(F.col("tip_amount"), upper=TIP_CAP),
        **{
            f"{name}_revenue": clip(F.col(name), 0.0, caps.get(name))
            for name in REVENUE_COLUMNS
        },
    }
    for amount in ("total_amount", "congestion_surcharge"):
        measures[f"{amount}_sum"] = F.col(amount)
        measures[f"{amount}_count"] = F.col(amount).isNotNull().cast("int")
    return add_time_parts(label_periods(trips, periods)).select(
        *_KEYS, *(value.alias(name) for name, value in measures.items())
    )


def summarise_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate the facts by time and by route in a single pass."""
    sums = [F.sum(name).alias(name) for name in facts.columns if name not in _KEYS]
    is_by_time = (F.grouping("pickup_date") == 0).alias("is_by_time")
    grouped = facts.groupingSets([TIME_KEYS, ROUTE_KEYS], *_KEYS)
    summary = materialize(grouped.agg(is_by_time, *sums))
    return summary.filter("is_by_time"), summary.filter("NOT is_by_time")


def _aggregate_facts(facts: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate the facts by ``keys`` to reduce the row count before a lookup join."""
    measures = [name for name in facts.columns if name not in (*_KEYS, "is_by_time")]
    return facts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def _mean(amount: str) -> Column:
    return F.try_divide(F.sum(f"{amount}_sum"), F.sum(f"{amount}_count")).alias(
        f"avg_{amount}"
    )


def _count_trips_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("trips")))


def _mean_temperature() -> Column:
    temperature = F.col("avg_temp_c")
    weighted = F.sum(temperature * F.col("trips"))
    return F.try_divide(weighted, _count_trips_where(temperature.isNotNull())).alias(
        "avg_temp_c"
    )


def hourly_profile(facts: DataFrame) -> DataFrame:
    """Compute the trip count and mean congestion surcharge per period and pickup hour."""
    return facts.groupBy("period", "pickup_hour").agg(
        F.sum("trips").alias("trip_count"), _mean("congestion_surcharge")
    )


def hourly_temperature_and_fare(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the trip-weighted mean temperature and mean total fare per period and pickup hour."""
    hourly_facts = _aggregate_facts(facts, "period", "pickup_date", "pickup_hour")
    return (
        add_weather(hourly_facts, weather, ["avg_temp_c"])
        .groupBy("period", "pickup_hour")
        .agg(_mean_temperature(), _mean("total_amount"))
    )


def fares_by_rate(facts: DataFrame) -> DataFrame:
    """Compute the mean total fare per period and known rate code."""
    rate_code = F.col("ratecodeid")
    return (
        facts.filter(rate_code.isin(*RATE_LABELS))
        .groupBy("period", rate_code)
        .agg(
            lookup_value(rate_code, RATE_LABELS).alias("rate_label"),
            _mean("total_amount"),
        )
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Sum monthly revenue by component, with refunds counted as zero and tips capped."""
    month = F.trunc("pickup_date", "month").alias("pickup_month")
    return (
        facts.groupBy(month, "period")
        .agg(*(sum_or_zero(f"{name}_revenue").alias(name) for name in REVENUE_COLUMNS))
        .withColumn("pickup_month", F.col("pickup_month").cast("string").substr(1, 7))
    )


def daily_volume(facts: DataFrame) -> DataFrame:
    """Count trips per pickup date."""
    return facts.groupBy("pickup_date", "period").agg(
        F.sum("trips").alias("trip_count")
    )


def zone_densities(
    facts: DataFrame, zones: DataFrame, periods: Periods = PANDEMIC_PERIODS
) -> DataFrame:
    """Compute tips and congestion surcharges per square kilometre for every zone and period."""
    zone_totals = facts.groupBy(
        "period", F.col("pulocationid").alias("locationid")
    ).agg(
        F.sum("tip_sum").alias("total_tip"),
        F.sum("congestion_surcharge_sum").alias("total_surcharge"),
    )
    return (
        zones.select(
            F.explode(F.lit(list(periods))).alias("period"), "locationid", "area_km2"
        )
        .join(zone_totals, ["period", "locationid"], "left")
        .na.fill(0.0, ["total_tip", "total_surcharge"])
        .withColumn("tip_per_km2", F.try_divide("total_tip", "area_km2"))
        .withColumn("surcharge_per_km2", F.try_divide("total_surcharge", "area_km2"))
    )


def poi_shares(facts: DataFrame, poi_lookup: DataFrame) -> DataFrame:
    """Compute the percentage of trips with each point-of-interest flag, per period."""
    percentages = [
        (_count_trips_where(F.col(f)) * 100 / F.sum("trips")).alias(f)
        for f in POI_FLAGS
    ]
    return (
        add_poi_flags(_aggregate_facts(facts, *ROUTE_KEYS), poi_lookup)
        .groupBy("period")
        .agg(*percentages)
        .unpivot("period", list(POI_FLAGS), "flag", "trip_percent")
    )


def period_totals(
    facts: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row of summary metrics per period."""
    daily_facts = add_holidays(
        _aggregate_facts(facts, "period", "pickup_date"), holidays
    )
    return (
        add_weather(daily_facts, weather, ["avg_temp_c"])
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trip_count"),
            _count_trips_where(F.col("is_holiday")).alias("holiday_trips"),
            sum_or_zero("tip_sum").alias("tip_sum"),
            _mean("total_amount"),
            _mean("congestion_surcharge"),
            _mean_temperature(),
        )
    )
