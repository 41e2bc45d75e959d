"""Jobs that analyze the effect of holidays and weather on trip demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.times import in_years
from curbside.operators import explore
from curbside.operators.enrich import TEMPERATURE_AND_RAIN, add_holidays, add_weather
from curbside.operators.holidays import NEW_YORK_HOLIDAYS, HolidayRule, build_calendar
from curbside.operators.ordering import top_k_per_group
from curbside.operators.periods import label_periods, years_in_periods
from curbside.operators.schema import add_date, add_year
from curbside.services import YELLOW
from curbside.sources.csv_tables import write_csv, write_reports
from curbside.sources.tables import load_table, load_trips, load_yellow
from curbside.sources.views import NamedTables
from curbside.workspace import materialize, resolve_output_dir

# One representative year for each phase of the pandemic.
MARKER_PERIODS = {
    "Pre-pandemic": (2018, 2018),
    "During pandemic": (2020, 2020),
    "Post-pandemic": (2022, 2022),
}
MARKER_YEARS = tuple(years_in_periods(MARKER_PERIODS))

TRIP_DAYS_QUESTION = """
SELECT year, period AS pandemic_period, pickup_date, is_holiday, holiday_name,
       count(*) AS trip_count, avg(avg_temp_c) AS avg_temp_c, avg(precip_mm) AS avg_precip_mm
FROM trips GROUP BY ALL
"""

# Maps each report name to its SQL query and sort columns.
HOLIDAY_QUESTIONS = {
    "holiday_trips": (
        """
        SELECT year, pandemic_period, is_holiday, sum(trip_count) AS trip_count
        FROM trip_days GROUP BY ALL
        """,
        ["year", "is_holiday"],
    ),
    "top_holidays": (
        """
        SELECT * FROM (
            SELECT year, holiday_name, sum(trip_count) AS trips, row_number() OVER (
                PARTITION BY year ORDER BY sum(trip_count) DESC, holiday_name) AS place
            FROM trip_days WHERE is_holiday GROUP BY year, holiday_name
        ) WHERE place <= 5
        """,
        ["year", "place"],
    ),
    "daily_weather": (
        "SELECT pickup_date, avg_temp_c, avg_precip_mm, trip_count FROM trip_days",
        ["pickup_date"],
    ),
}


def _daily_trips_with_weather(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    daily_df = explore.daily_trips(load_yellow(spark, data_dir, years))
    return add_weather(
        daily_df, load_table(spark, data_dir, "daily_weather"), TEMPERATURE_AND_RAIN
    )


def holiday_calendar(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = tuple(range(2012, 2025)),
    rules: Sequence[HolidayRule] = NEW_YORK_HOLIDAYS,
) -> DataFrame:
    """Build a holiday calendar from rules, including observed dates and daily trip counts."""
    daily_df = explore.daily_trips(load_yellow(spark, data_dir, years))
    counts_df = daily_df.withColumnRenamed("pickup_date", "holiday_date")
    return (
        build_calendar(spark, years, rules)
        .join(counts_df, "holiday_date", "left")
        .na.fill(0)
    )


def holiday_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips on holidays and non-holidays, using the ``holiday_dates`` table."""
    daily_df = explore.daily_trips(
        load_yellow(spark, data_dir).filter(F.col("pickup_ts").isNotNull())
    )
    flagged_df = add_holidays(daily_df, load_table(spark, data_dir, "holiday_dates"))
    return flagged_df.groupBy("is_holiday").agg(F.sum("trip_count").alias("trip_count"))


def public_holiday_trips(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = tuple(YELLOW.years),
    rules: Sequence[HolidayRule] = NEW_YORK_HOLIDAYS,
) -> DataFrame:
    """Count trips by service, year and public holiday, using a calendar built from ``rules``."""
    daily_df = explore.daily_trips(
        load_trips(spark, data_dir, years=years), ["service"]
    )
    return (
        add_holidays(daily_df, build_calendar(spark, years, rules))
        .filter("is_holiday")
        .groupBy("service", F.year("pickup_date").alias("year"), "holiday_name")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def top_holidays(
    spark: SparkSession, data_dir: str, years: Sequence[int] = MARKER_YEARS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` holidays by trip count for each year."""
    daily_df = explore.daily_trips(load_yellow(spark, data_dir, years))
    holidays_df = (
        add_holidays(daily_df, load_table(spark, data_dir, "holiday_dates"))
        .filter("is_holiday")
        .groupBy(F.year("pickup_date").alias("year"), "holiday_name")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    ranked_df = top_k_per_group(
        holidays_df, [F.desc("trip_count"), "holiday_name"], k, ["year"]
    )
    return ranked_df.select("year", "place", "holiday_name", "trip_count")


def holiday_sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = MARKER_YEARS,
    also_ask: Sequence[str] = (),
) -> DataFrame:
    """Register enriched yellow trips as temp views and run the holiday report queries.

    The views are ``trips``, ``trips_<year>`` for each year, and ``trip_days``, a materialized daily
    aggregate that lets the built-in queries share a single scan. Writes each result as CSV, naming
    those of the ad hoc queries in ``also_ask`` as ``answer_<n>``. Returns the holiday and
    non-holiday trip counts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    trips_df = add_date(add_year(load_yellow(spark, data_dir, years)))
    trips_df = label_periods(trips_df, MARKER_PERIODS, other="Other")
    trips_df = add_holidays(trips_df, load_table(spark, data_dir, "holiday_dates"))
    trips_df = add_weather(trips_df, load_table(spark, data_dir, "daily_weather"))
    with NamedTables(spark) as views:
        views.register("trips", trips_df)
        for year in years:
            views.register(
                f"trips_{year:d}", trips_df.filter(in_years(F.col("pickup_ts"), [year]))
            )
        views.register("trip_days", materialize(views.query(TRIP_DAYS_QUESTION)))
        reports = {
            name: (views.query(sql), sort_cols)
            for name, (sql, sort_cols) in HOLIDAY_QUESTIONS.items()
        }
        for query_no, sql in enumerate(also_ask, start=1):
            write_csv(views.query(sql), f"{output_path}/answer_{query_no}")
    write_reports(spark, reports, output_path)
    return reports["holiday_trips"][0]


def daily_weather_demand(
    spark: SparkSession, data_dir: str, years: Sequence[int] = MARKER_YEARS
) -> DataFrame:
    """Return daily trip counts joined with temperature and precipitation."""
    return _daily_trips_with_weather(spark, data_dir, years).select(
        "pickup_date",
        "avg_temp_c",
        F.col("precip_mm").alias("avg_precip_mm"),
        "trip_count",
    )


def weather_correlation(
    spark: SparkSession, data_dir: str, years: Sequence[int] = MARKER_YEARS
) -> DataFrame:
    """Test the correlation of daily trip counts with temperature and precipitation, per year."""
    daily_df = _daily_trips_with_weather(spark, data_dir, years)
    stats_df = explore.correlate_with_measures(daily_df, TEMPERATURE_AND_RAIN)
    return stats_df.select("year", "measure", "day_count", "correlation", "p_value")


def weather_trend(
    spark: SparkSession, data_dir: str, years: Sequence[int] = MARKER_YEARS
) -> DataFrame:
    """Fit per-year linear regressions of daily trip counts on temperature and on precipitation."""
    daily_df = _daily_trips_with_weather(spark, data_dir, years)
    stats_df = explore.correlate_with_measures(daily_df, TEMPERATURE_AND_RAIN)
    return stats_df.select("year", "measure", "day_count", "slope", "intercept")


def describe_weather(
    spark: SparkSession, data_dir: str, years: Sequence[int] = tuple(range(2016, 2025))
) -> DataFrame:
    """Compute summary statistics for temperature and precipitation, weighted by trip count."""
    return explore.describe_days(
        _daily_trips_with_weather(spark, data_dir, years), TEMPERATURE_AND_RAIN
    )
