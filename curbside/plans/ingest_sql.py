"""DuckDB SQL equivalents of the jobs in :mod:`curbside.plans.ingest`."""

from curbside.plans.common_sql import VALIDATED_TRIPS, TRIPS, nan_to_null, statement

_CORE_COLUMNS = """pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, fare_amount,
    tip_amount, passenger_count"""


def _zero_fill(*columns: str) -> str:
    return ", ".join(
        f"coalesce({nan_to_null(column)}, 0) AS {column}" for column in columns
    )


UNIFY_TRIPS = statement(
    TRIPS,
    f"""SELECT service, {_CORE_COLUMNS}, hvfhs_license_num, year, month, pickup_hour, pickup_date,
               duration_seconds
        FROM trips""",
)

INGEST_TRIPS_STRICT = statement(
    VALIDATED_TRIPS,
    f"SELECT service, year, {_CORE_COLUMNS} FROM judged WHERE in_loaded_file AND is_kept",
)

INGEST_YELLOW_LENIENT = f"""
SELECT year(tpep_pickup_datetime)::INT AS year, {_zero_fill("vendorid")}, tpep_pickup_datetime,
       tpep_dropoff_datetime, {_zero_fill("passenger_count", "trip_distance", "ratecodeid")},
       store_and_fwd_flag, {_zero_fill("pulocationid", "dolocationid", "payment_type")},
       {_zero_fill("fare_amount", "tip_amount", "tolls_amount", "improvement_surcharge")},
       {_zero_fill("total_amount", "congestion_surcharge", "airport_fee")}
FROM yellow_trips
WHERE regexp_matches(source_file, '^yellow_tripdata_20(1[6-9]|2[0-5])')
  AND year(tpep_pickup_datetime) BETWEEN 2016 AND 2025
"""

SCAN_YEAR_PARTITIONS = statement(
    TRIPS,
    """SELECT year, pickup_ts AS tpep_pickup_datetime, pulocationid, fare_amount
       FROM yellow WHERE year BETWEEN 2018 AND 2023""",
)

STORE_RAW_TRIPS = statement(
    TRIPS,
    """SELECT service, year, count(*) AS trip_count,
              count(*) FILTER (dropoff_ts IS NULL OR dropoff_ts <= pickup_ts) AS bad_time_count
       FROM trips WHERE year IS NOT NULL GROUP BY ALL""",
)
