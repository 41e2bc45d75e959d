"""DuckDB SQL equivalents of the jobs in :mod:`curbside.plans.explore`."""

from curbside.plans.common_sql import TRIPS, WEATHER, nan_to_null, statement

_TOP_ZONES = """
top_zones AS (
    SELECT service, (row_number() OVER (
               PARTITION BY service ORDER BY count(*) DESC, pulocationid))::INT AS place,
           pulocationid, count(*) AS trip_count
    FROM trips WHERE pulocationid IS NOT NULL GROUP BY service, pulocationid QUALIFY place <= 10)"""

SERVICE_YEARLY_REPORT = statement(
    TRIPS,
    """SELECT service, year, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
              avg(fare_amount) FILTER (service <> 'fhvhv') AS avg_fare_amount, service_rows
       FROM (SELECT *, count(*) OVER (PARTITION BY service) AS service_rows FROM trips)
       WHERE year IS NOT NULL GROUP BY ALL""",
)

SERVICE_SIMILARITY = statement(
    TRIPS,
    _TOP_ZONES,
    "yearly AS (SELECT service, year, count(*) AS n FROM trips GROUP BY ALL)",
    """services AS (
        SELECT name, (SELECT list(pulocationid) FROM top_zones WHERE service = name) AS top
        FROM (VALUES ('fhv'), ('fhvhv'), ('green'), ('yellow')) names(name))""",
    f"""shared AS (
        SELECT a.service AS service_a, b.service AS service_b, count(*) AS years,
               {nan_to_null("corr(a.n, b.n)")} AS correlation
        FROM yearly a JOIN yearly b USING (year) GROUP BY ALL)""",
    """SELECT a.name AS service_a, b.name AS service_b, coalesce(years, 0)::INT AS shared_years,
              correlation, len(list_intersect(a.top, b.top))
                  / (len(a.top) + len(b.top) - len(list_intersect(a.top, b.top))) AS jaccard
       FROM services a JOIN services b ON a.name < b.name
       LEFT JOIN shared ON shared.service_a = a.name AND shared.service_b = b.name""",
)

TRIPS_PER_MONTH = statement(
    TRIPS,
    """SELECT service, year, month, make_date(year, month, 1) AS month_start, count(*) AS trip_count
       FROM trips WHERE year IS NOT NULL GROUP BY ALL""",
)

TOP_PICKUP_ZONES = statement(TRIPS, _TOP_ZONES, "SELECT * FROM top_zones")

EARLIEST_TRIPS = statement(
    TRIPS,
    """SELECT service, (row_number() OVER (PARTITION BY service
                  ORDER BY pickup_ts, dropoff_ts, pulocationid, dolocationid))::INT AS place,
              pickup_ts, dropoff_ts, pulocationid, dolocationid
       FROM trips QUALIFY place <= 5""",
)

BOROUGH_TRIP_COUNTS = statement(
    TRIPS,
    """SELECT service, coalesce(p.borough, 'Unknown') AS pickup_borough,
              coalesce(d.borough, 'Unknown') AS dropoff_borough, count(*) AS trip_count
       FROM trips LEFT JOIN zone_lookup p ON p.locationid = pulocationid
       LEFT JOIN zone_lookup d ON d.locationid = dolocationid GROUP BY ALL""",
)

ADHOC_SQL = statement(
    TRIPS,
    WEATHER,
    """SELECT service, coalesce(borough, 'Unknown') AS borough, count(*) AS trip_count,
              count(holiday_date) AS holiday_trips, count(*) FILTER (precip_mm > 0) AS wet_day_trips
       FROM trips LEFT JOIN zone_lookup ON locationid = pulocationid
       LEFT JOIN weather USING (pickup_date)
       LEFT JOIN holiday_dates ON holiday_date = pickup_date GROUP BY ALL""",
)

# Sorted non-null values of each measure that describe_trip_measures profiles.
TRIP_MEASURE_VALUES = statement(
    TRIPS,
    """SELECT service, year, measure, list(value ORDER BY value) FILTER (value IS NOT NULL) AS known
       FROM (SELECT service, year, fare_amount, trip_distance, duration_seconds FROM trips)
       UNPIVOT INCLUDE NULLS (value FOR measure IN (fare_amount, trip_distance, duration_seconds))
       WHERE year IS NOT NULL GROUP BY ALL""",
)
