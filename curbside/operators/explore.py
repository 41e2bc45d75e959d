"""Exploratory aggregates: trip volumes, top zones, distributions and service similarity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.statistics import correlation_p_value, least_squares, pearson
from curbside.operators.ordering import top_k_per_group
from curbside.operators.schema import add_date, union_all

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Accuracy for percentile_approx; the relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000

_MEAN_COLUMNS = ("trip_distance", "fare_amount")


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips by service and pickup month, with the sums and counts needed for means.

    Trips without a pickup timestamp are grouped under a null month.
    """
    partial_aggs = [
        agg_func(measure).alias(f"{measure}_{suffix}")
        for measure in _MEAN_COLUMNS
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    ]
    return (
        trips.groupBy("service", F.trunc("pickup_ts", "month").alias("month_start"))
        .agg(F.count("*").alias("trip_count"), *partial_aggs)
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
    )


def monthly_trips(totals: DataFrame) -> DataFrame:
    """Return trip counts per service and month from :func:`monthly_totals`."""
    dated_totals = totals.filter(F.col("month_start").isNotNull())
    return dated_totals.select("service", "year", "month", "month_start", "trip_count")


def yearly_means(totals: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_totals` to yearly trip count, mean distance and mean fare per service.

    ``service_rows`` is the service's total row count, including trips without a pickup timestamp.
    """
    means = [
        F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(
            f"avg_{measure}"
        )
        for measure in _MEAN_COLUMNS
    ]
    return (
        totals.groupBy("service", "year")
        .agg(F.sum("trip_count").alias("trip_count"), *means)
        .withColumn(
            "service_rows", F.sum("trip_count").over(Window.partitionBy("service"))
        )
        .filter(F.col("year").isNotNull())
    )


def daily_trips(trips: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count trips per pickup date."""
    return (
        add_date(trips)
        .groupBy(*group_cols, "pickup_date")
        .agg(F.count("*").alias("trip_count"))
    )


def hourly_fares(trips: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the trip count, non-null fare count and mean fare per pickup hour."""
    return trips.groupBy(*group_cols, F.hour("pickup_ts").alias("pickup_hour")).agg(
        F.count("*").alias("trip_count"),
        F.count("fare_amount").alias("fare_count"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def busiest_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each service's top ``k`` pickup zones by trip count, breaking ties by lowest ID."""
    counts = (
        trips.filter(F.col("pulocationid").isNotNull())
        .groupBy("service", "pulocationid")
        .agg(F.count("*").alias("trip_count"))
    )
    return top_k_per_group(
        counts, [F.desc("trip_count"), "pulocationid"], k, ["service"]
    ).select("service", "place", "pulocationid", "trip_count")


def compare_services(
    yearly: DataFrame, top_zones: DataFrame, services: Sequence[str]
) -> DataFrame:
    """Compute the yearly trip correlation and top-zone Jaccard similarity of each service pair.

    Pivoting by service lets a single aggregation cover every pair, avoiding a self-join.
    """
    services = sorted(set(services))
    pivoted = (
        union_all(
            [
                yearly.select("service", "year", "trip_count"),
                top_zones.select("service", "pulocationid", "trip_count"),
            ]
        )
        .groupBy("year", "pulocationid")
        .pivot("service", services)
        .sum("trip_count")
    )

    def compare_pair(a: str, b: str) -> Column:
        yearly_a, yearly_b = (
            F.when(F.col("year").isNotNull(), F.col(s)) for s in (a, b)
        )
        is_top_a, is_top_b = (
            F.col("year").isNull() & F.col(s).isNotNull() for s in (a, b)
        )
        jaccard = F.try_divide(
            F.count_if(is_top_a & is_top_b), F.count_if(is_top_a | is_top_b)
        )
        return F.struct(
            F.lit(a).alias("service_a"),
            F.lit(b).alias("service_b"),
            F.regr_count(yearly_a, yearly_b).cast("int").alias("shared_years"),
            pearson(yearly_a, yearly_b).alias("correlation"),
            F.when(F.bool_or(is_top_a) & F.bool_or(is_top_b), jaccard).alias("jaccard"),
        )

    pairs = F.array(*(compare_pair(a, b) for a, b in combinations(services, 2)))
    return pivoted.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def correlation_matrix(yearly: DataFrame, services: Sequence[str]) -> DataFrame:
    """Build the correlation matrix of yearly trip counts, using the years common to each pair."""
    pivoted = yearly.groupBy("year").pivot("service", list(services)).sum("trip_count")

    def build_row(a: str) -> Column:
        correlations = (pearson(F.col(a), F.col(b)).alias(b) for b in services)
        return F.struct(F.lit(a).alias("service"), *correlations)

    return pivoted.agg(F.array(*map(build_row, services)).alias("rows")).select(
        F.inline("rows")
    )


def correlate_with_measures(daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Correlate daily ``trip_count`` with each measure per year, with p-value and linear fit."""
    value = F.col("value")
    trip_count = F.col("trip_count")
    slope, intercept = least_squares(value, trip_count)
    day_count = F.count(value)
    return (
        daily.unpivot(["pickup_date", "trip_count"], list(measures), "measure", "value")
        .groupBy(F.year("pickup_date").alias("year"), "measure")
        .agg(
            day_count.alias("day_count"),
            F.when(day_count >= 3, pearson(value, trip_count)).alias("correlation"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
        .withColumn(
            "p_value", correlation_p_value(F.col("correlation"), F.col("day_count"))
        )
    )


def describe(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles per group and measure."""

    def summarize(measure: str) -> Column:
        quartiles = F.percentile_approx(
            measure, list(QUARTILES.values()), QUARTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.avg(measure).alias("mean_value"),
            F.stddev_samp(measure).alias("std_value"),
            F.min(measure).alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(measure).alias("max_value"),
        )

    summaries = F.array(*map(summarize, measures)).alias("summaries")
    return (
        df.groupBy(*group_cols)
        .agg(summaries)
        .select(*group_cols, F.inline("summaries"))
    )


def describe_days(daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe` statistics over one row per day, weighted by ``trip_count``.

    Daily data is small enough to sort, so these quartiles are exact.
    """
    value = F.col("value")
    weight = F.col("trip_count")
    measure_window = Window.partitionBy("measure")
    total_weight = F.sum(weight).over(measure_window)
    ranked_values = (
        daily.unpivot("trip_count", list(measures), "measure", "value")
        .filter(value.isNotNull())
        .withColumns(
            {
                "rank": F.sum(weight).over(measure_window.orderBy(value))
                / total_weight,
                "mean": F.sum(value * weight).over(measure_window) / total_weight,
            }
        )
    )
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2)
    summaries = ranked_values.groupBy("measure").agg(
        F.sum(weight).alias("value_count"),
        F.max("mean").alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            F.min(F.when(F.col("rank") >= q, value)).alias(name)
            for name, q in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )
    all_measures = daily.sparkSession.tvf.explode(F.lit(list(measures))).toDF("measure")
    return all_measures.join(summaries, "measure", "left").na.fill(0, ["value_count"])
