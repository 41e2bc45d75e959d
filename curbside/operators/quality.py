"""Flag, count and filter trips using thirteen data quality rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.file_names import extract_year
from curbside.functions.times import in_years
from curbside.functions.values import any_of
from curbside.operators.ordering import top_k_per_group
from curbside.operators.schema import (
    TRIP_COLUMNS,
    add_year,
    with_columns_evaluated_once,
    conform_to_schema,
    cast_raw_timestamps,
)
from curbside.services import LAST_YEAR, SERVICES, Service

# Upper bounds on the duration and passenger count of a valid trip.
MAX_DURATION_SECONDS = 86_400
MAX_PASSENGERS = 6

# Data quality issue names, in report column order.
ISSUES = (
    "invalid_year",
    "same_pickup_dropoff",
    "dropoff_before_pickup",
    "zero_distance",
    "negative_fare",
    "missing_pickup",
    "missing_dropoff",
    "long_trip_duration",
    "zero_trip_duration",
    "missing_passenger_count",
    "extreme_passenger_count",
    "negative_tip",
    "pickup_eq_dropoff_location",
)


def _by_service(condition: Callable[[Service], Column]) -> Column:
    """Build a per-service predicate, constant-folded to one branch on a single-service table."""
    return any_of(
        (F.col("service") == name) & condition(spec) for name, spec in SERVICES.items()
    )


def _picked_up_in(first_year: int, last_year: int) -> Column:
    return in_years(F.col("pickup_ts"), range(first_year, last_year + 1))


def _in_profiled_years() -> Column:
    return _by_service(
        lambda service: _picked_up_in(service.first_profiled_year, LAST_YEAR)
    )


def _issue_flags(
    year_is_valid: Column, expects_passengers: Column
) -> dict[str, Column]:
    """Build a non-null boolean flag per rule; comparisons with null are treated as false."""
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    passengers = F.col("passenger_count")
    max_duration = F.expr(f"INTERVAL {MAX_DURATION_SECONDS} SECONDS")
    rules = {
        "invalid_year": pickup.isNull() | ~year_is_valid,
        "same_pickup_dropoff": pickup == dropoff,
        "dropoff_before_pickup": dropoff < pickup,
        "zero_distance": F.col("trip_distance") == 0,
        "negative_fare": F.col("fare_amount") < 0,
        "missing_pickup": pickup.isNull(),
        "missing_dropoff": dropoff.isNull(),
        "long_trip_duration": dropoff > pickup + max_duration,
        "zero_trip_duration": dropoff <= pickup,
        "missing_passenger_count": expects_passengers & passengers.isNull(),
        "extreme_passenger_count": passengers > MAX_PASSENGERS,
        "negative_tip": F.col("tip_amount") < 0,
        "pickup_eq_dropoff_location": F.col("pulocationid") == F.col("dolocationid"),
    }
    return {issue: rules[issue].eqNullSafe(True) for issue in ISSUES}


def flag_issues(trips: DataFrame) -> DataFrame:
    """Add one boolean column per issue.

    If a service does not record passenger counts, all its trips get ``missing_passenger_count``.
    """
    return trips.withColumns(_issue_flags(_in_profiled_years(), F.lit(True)))


def is_clean(inclusive_years: bool = False) -> Column:
    """Build a predicate for trips with no issues, ignoring columns the source does not record.

    The first and last loaded year of a service are invalid unless ``inclusive_years`` is set.
    """
    margin = 0 if inclusive_years else 1
    year_is_valid = _by_service(
        lambda s: _picked_up_in(s.first_year + margin, LAST_YEAR - margin)
    )
    return ~any_of(_issue_flags(year_is_valid, F.col("has_passenger_count")).values())


def clean_trips(trips: DataFrame, inclusive_years: bool = False) -> DataFrame:
    """Filter out trips with any data quality issue."""
    return trips.filter(is_clean(inclusive_years))


def count_cleaning_results(
    trips: DataFrame, by: Sequence[str], inclusive_years: bool = False
) -> DataFrame:
    """Count input rows and the rows kept and dropped by cleaning, per group."""
    is_valid = is_clean(inclusive_years)
    return (
        trips.groupBy(*by)
        .agg(F.count("*").alias("rows_in"), F.count_if(is_valid).alias("rows_kept"))
        .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))
    )


def load_uncleaned_trips(
    raw: DataFrame, service: Service, years: Sequence[int]
) -> DataFrame:
    """Return uncleaned rows whose source file year and pickup year are both in ``years``.

    Missing numeric values are filled with zero. Columns keep their raw names, in lower case, and
    ``year`` is added. Rows with a null ``source_file`` pass the file year filter.
    """
    trips = cast_raw_timestamps(raw, service)
    trips = conform_to_schema(
        trips, {name: TRIP_COLUMNS.get(name, dtype) for name, dtype in trips.dtypes}
    )
    prefixes = [f"{service.name}_tripdata_{year}" for year in years]
    source_file = F.col("source_file")
    return (
        trips.filter(
            source_file.isNull() | any_of(map(source_file.startswith, prefixes))
        )
        .filter(in_years(F.col(service.pickup_column), years))
        .na.fill(0)
        .withColumn("year", F.year(service.pickup_column))
    )


def count_issues(trips: DataFrame, valid_years_only: bool = True) -> DataFrame:
    """Count trips and each issue per service and pickup year, over the profiled files."""
    if valid_years_only:
        trips = trips.filter(_in_profiled_years())
    counts_by_file = (
        flag_issues(add_year(trips))
        .groupBy("service", "year", "source_file")
        .agg(
            F.count("*").alias("trip_count"), *(F.count_if(i).alias(i) for i in ISSUES)
        )
    )
    # Filter files after aggregating, so file names are parsed once per group, not once per trip.
    is_profiled = _by_service(
        lambda service: F.col("file_year") >= service.first_profiled_year
    )
    return (
        with_columns_evaluated_once(
            counts_by_file, {"file_year": extract_year(F.col("source_file"))}
        )
        .filter(F.col("source_file").isNull() | is_profiled)
        .groupBy("service", "year")
        .agg(*(F.sum(name).alias(name) for name in ("trip_count", *ISSUES)))
    )


def compute_issue_rates(counts: DataFrame) -> DataFrame:
    """Unpivot yearly issue counts and add each issue's rate as a fraction of the year's trips."""
    return (
        counts.unpivot(
            ["service", "year", "trip_count"], list(ISSUES), "issue", "issue_count"
        )
        .withColumn("issue_rate", F.col("issue_count") / F.col("trip_count"))
        .drop("trip_count")
    )


def worst_issues(rates: DataFrame, k: int = 5) -> DataFrame:
    """Return each service's top ``k`` issues, ranked by the unweighted mean of yearly rates."""
    means = rates.groupBy("service", "issue").agg(
        F.avg("issue_rate").alias("mean_rate")
    )
    order = [F.round("mean_rate", 12).desc(), "issue"]
    return top_k_per_group(means, order, k, ["service"]).select(
        "service", "place", "issue", "mean_rate"
    )
