"""DuckDB SQL equivalents of the plans in :mod:`curbside.plans.quality`."""

from curbside.plans.common_sql import VALIDATED_TRIPS, TRIPS, statement

_RULES = {
    "invalid_year": "year IS NULL OR year NOT BETWEEN start_year AND 2025",
    "same_pickup_dropoff": "duration_seconds = 0",
    "dropoff_before_pickup": "duration_seconds < 0",
    "zero_distance": "trip_distance = 0",
    "negative_fare": "fare_amount < 0",
    "missing_pickup": "pickup_ts IS NULL",
    "missing_dropoff": "dropoff_ts IS NULL",
    "long_trip_duration": "duration_seconds > 86400",
    "zero_trip_duration": "duration_seconds <= 0",
    "missing_passenger_count": "passenger_count IS NULL",
    "extreme_passenger_count": "passenger_count > 6",
    "negative_tip": "tip_amount < 0",
    "pickup_eq_dropoff_location": "pulocationid = dolocationid",
}
_ISSUES = ", ".join(_RULES)

_PROFILE = rf"""{TRIPS},
flagged AS (
    SELECT *, {", ".join(f"coalesce({rule}, false) AS {issue}" for issue, rule in _RULES.items())}
    FROM trips JOIN (VALUES ('yellow', 2012), ('green', 2014), ('fhv', 2015), ('fhvhv', 2019))
        starts(service, start_year) USING (service)),
counts AS (
    SELECT service, year, count(*) AS trip_count,
           {", ".join(f"count(*) FILTER ({issue}) AS {issue}" for issue in _RULES)}
    FROM flagged WHERE try_cast(regexp_extract(source_file, '\d\d\d\d') AS INT) >= start_year
    GROUP BY service, year),
profile AS (SELECT * FROM counts WHERE invalid_year = 0),
rates AS (
    SELECT service, year, issue, issue_count, issue_count / trip_count AS issue_rate
    FROM profile UNPIVOT (issue_count FOR issue IN ({_ISSUES})))"""

FLAG_TRIP_ISSUES = statement(
    _PROFILE,
    f"SELECT service, source_file, pickup_ts, dropoff_ts, {_ISSUES} FROM flagged",
)

QUALITY_PROFILE = statement(_PROFILE, "SELECT * FROM profile")

QUALITY_PROFILE_YELLOW_ALL_YEARS = statement(
    _PROFILE, "SELECT * EXCLUDE (service) FROM counts WHERE service = 'yellow'"
)

ISSUE_RATES = statement(_PROFILE, "SELECT * FROM rates")

TOP_ISSUES = statement(
    _PROFILE,
    """SELECT service, (row_number() OVER (
                  PARTITION BY service ORDER BY round(mean_rate, 12) DESC, issue))::INT AS place,
              issue, mean_rate
       FROM (SELECT service, issue, avg(issue_rate) AS mean_rate FROM rates GROUP BY ALL)
       QUALIFY place <= 5""",
)

CLEANING_AUDIT = statement(
    VALIDATED_TRIPS,
    """SELECT service, source_file, count(*) AS rows_in, count(*) FILTER (is_kept) AS rows_kept,
              count(*) FILTER (NOT is_kept) AS rows_dropped
       FROM judged GROUP BY ALL""",
)

CLEAN_YEARLY_SUMMARY = statement(
    VALIDATED_TRIPS,
    """SELECT service, year, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
              avg(fare_amount) AS avg_fare_amount
       FROM judged WHERE is_kept GROUP BY ALL""",
)
