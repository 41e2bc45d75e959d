"""DuckDB SQL equivalents of the jobs in :mod:`curbside.plans.formats`."""

from curbside.plans.common_sql import TRIPS, statement

EXPORT_PERIOD_CSV = statement(
    TRIPS,
    """SELECT CASE WHEN year <= 2019 THEN 'pre_pandemic' WHEN year <= 2021 THEN 'during_pandemic'
                   ELSE 'post_pandemic' END AS period,
              year, count(*) AS trip_count, min(pickup_ts) AS first_pickup,
              max(dropoff_ts) AS last_dropoff, coalesce(sum(total_amount), 0) AS total_amount_sum,
              count(*) - count(total_amount) AS missing_totals
       FROM yellow WHERE year BETWEEN 2016 AND 2025 GROUP BY ALL""",
)

HOURLY_FARE_STATS = statement(
    TRIPS,
    """SELECT unnest(['parquet', 'csv']) AS source_format, pickup_hour, count(*) AS trip_count,
              count(fare_amount) AS fare_count, avg(fare_amount) AS avg_fare
       FROM yellow WHERE year = 2020 GROUP BY pickup_hour""",
)

# Validation stats from the format benchmark, excluding file sizes and timings.
FORMAT_CHECK_FIGURES = statement(
    TRIPS,
    """SELECT unnest(['csv', 'csv_gzip', 'parquet', 'orc']) AS file_format, count(*) AS row_count,
              coalesce(sum(fare_amount), 0) AS fare_sum,
              count(*) - count(passenger_count) AS missing_passengers,
              max(dropoff_ts) AS last_dropoff
       FROM trips WHERE service = 'green' AND year = 2024""",
)
