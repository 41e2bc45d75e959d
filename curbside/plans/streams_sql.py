"""DuckDB SQL equivalents of the final results of the plans in :mod:`curbside.plans.streams`."""

from curbside.plans.common_sql import (
    TOP_LOCATIONS_CTES,
    SORTED_BLOCKS,
    TRIP_MESSAGES,
    TRIPS,
    VECTORS,
    bodies,
    json_number,
    json_time,
    rolling_columns,
    statement,
)

_MEASURES = ("trip_distance", "passenger_count", "total_amount")
_BOROUGH = "PARTITION BY borough ORDER BY message_id"


def _rolling_columns_ignore_nulls(measure: str) -> str:
    window = f"PARTITION BY location_group, {measure} IS NULL ORDER BY message_id"
    return rolling_columns(measure, window, f"{measure} IS NOT NULL")


REPLAY_BOROUGH_TOTALS = statement(
    TRIPS,
    """SELECT coalesce(borough, 'Unknown') AS borough, count(*) AS trip_count,
              coalesce(sum(total_amount), 0) AS total_amount_sum, min(pickup_ts) AS first_pickup,
              max(pickup_ts) AS last_pickup
       FROM yellow LEFT JOIN zone_lookup ON locationid = pulocationid
       WHERE year = 2021 GROUP BY ALL""",
)

# The fields published for each trip, excluding the raw JSON payload.
PUBLISHED_FIELDS = statement(
    TRIPS,
    """SELECT 'taxi-stream' AS topic, coalesce(pulocationid::VARCHAR, 'Unknown') AS msg_key,
              pickup_ts, dropoff_ts, dolocationid, total_amount
       FROM yellow WHERE year = 2021""",
)

_FIELDS = (
    "trip_distance",
    "fare_amount",
    "base_passenger_fare",
    "tip_amount",
    "passenger_count",
)

STREAM_CURATE_MESSAGES = statement(
    bodies("trip_messages"),
    f"""fields AS (
        SELECT message_id, body IS NOT NULL AS is_readable, topic = 'yellow-taxi' AS is_yellow,
               CASE topic WHEN 'yellow-taxi' THEN 'yellow' WHEN 'fhvhv-taxi' THEN 'fhvhv' END
                   AS service,
               if(is_yellow, {json_time("tpep_pickup_datetime")}, {json_time("pickup_datetime")})
                   AS pickup_ts,
               if(is_yellow, {json_time("tpep_dropoff_datetime")}, {json_time("dropoff_datetime")})
                   AS dropoff_ts,
               {", ".join(map(json_number, ("pulocationid", "dolocationid", *_FIELDS)))}
        FROM bodies)""",
    """sent AS (
        SELECT message_id, is_yellow, year(pickup_ts)::INT AS year, pickup_ts, dropoff_ts,
               if(pulocationid % 1 = 0, try_cast(pulocationid AS BIGINT), NULL) AS pulocationid,
               if(dolocationid % 1 = 0, try_cast(dolocationid AS BIGINT), NULL) AS dolocationid,
               if(is_yellow, trip_distance, NULL) AS trip_distance,
               if(is_yellow, fare_amount, base_passenger_fare) AS fare_amount,
               if(is_yellow, tip_amount, NULL) AS tip_amount,
               if(is_yellow, passenger_count, NULL) AS passenger_count
        FROM fields WHERE service IS NOT NULL)""",
    """kept AS (
        SELECT * EXCLUDE is_yellow FROM sent
        WHERE epoch_us(dropoff_ts) - epoch_us(pickup_ts) BETWEEN 1 AND 86400e6
          AND year > if(is_yellow, 2012, 2019) AND year < 2025
          AND (passenger_count <= 6 OR NOT is_yellow)
          AND (trip_distance = 0 OR fare_amount < 0 OR tip_amount < 0
               OR pulocationid = dolocationid) IS NOT TRUE)""",
    """SELECT message_id, service,
              CASE WHEN service IS NULL THEN 'unknown_topic' WHEN NOT is_readable THEN 'unreadable'
                   WHEN year IS NULL THEN 'dropped' ELSE 'kept' END AS status,
              kept.* EXCLUDE message_id
       FROM fields LEFT JOIN kept USING (message_id)""",
)

STREAM_DECODE_MESSAGES = statement(TRIP_MESSAGES, "SELECT * FROM decoded")

STREAM_TRIP_VECTORS = statement(
    VECTORS,
    """SELECT message_id, topic,
              [trip_distance, fare_amount, passenger_count, minutes, tip_amount] AS features
       FROM vectors""",
)

STREAM_REORDER = statement(
    SORTED_BLOCKS,
    """SELECT message_id, block_no, block_position, event_time
       FROM blocks WHERE topic = 'yellow-taxi'""",
)

STREAM_BOROUGH_STATS = statement(
    TRIP_MESSAGES,
    f"""filled AS (
        SELECT message_id, topic, event_time, coalesce(borough, 'Unknown') AS borough,
               {", ".join(f"coalesce({measure}, 0) AS {measure}" for measure in _MEASURES)}
        FROM readable LEFT JOIN zone_lookup ON locationid = pulocationid)""",
    f"""SELECT message_id, topic, event_time, borough,
               {", ".join(rolling_columns(measure, _BOROUGH) for measure in _MEASURES)}
        FROM filled""",
)

STREAM_LOCATION_STATS = statement(
    TRIP_MESSAGES,
    """grouped AS (
        SELECT *, coalesce(borough, pulocationid::VARCHAR, 'None') AS location_group
        FROM readable LEFT JOIN zone_lookup ON locationid = pulocationid)""",
    f"""SELECT message_id, location_group, {", ".join(map(_rolling_columns_ignore_nulls, _MEASURES))}
        FROM grouped""",
)

STREAM_TOP_LOCATIONS = statement(
    TRIP_MESSAGES,
    """visits AS (
        SELECT message_id, unnest(['pickup', 'dropoff']) AS zone_role,
               unnest([pulocationid, dolocationid]) AS locationid
        FROM readable)""",
    """SELECT zone_role, (row_number() OVER (
                  PARTITION BY zone_role ORDER BY count(*) DESC, min(message_id)))::INT AS place,
              coalesce(locationid::VARCHAR, 'Unknown') AS zone_label,
              coalesce(min(borough), 'Unknown') AS borough, count(*) AS trip_count
       FROM visits LEFT JOIN zone_lookup USING (locationid)
       GROUP BY zone_role, locationid QUALIFY place <= 10""",
)

STREAM_RUNNING_TOP_LOCATIONS = statement(
    TRIP_MESSAGES,
    "numbered AS (SELECT *, row_number() OVER (ORDER BY message_id) AS trip_no FROM readable)",
    TOP_LOCATIONS_CTES,
    "SELECT * FROM leaders",
)

STREAM_SLIDING_WINDOW = statement(
    VECTORS,
    """spread AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45]))
                   AS window_start
        FROM vectors)""",
    """SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS vector_count,
              avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_amount,
              avg(passenger_count) AS avg_passenger_count, avg(minutes) AS avg_minutes,
              avg(tip_amount) AS avg_tip_amount
       FROM spread GROUP BY window_start""",
)
