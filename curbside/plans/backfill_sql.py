"""DuckDB reference queries for :mod:`curbside.plans.backfill`."""

from curbside.plans.common_sql import (
    TOP_LOCATIONS_CTES,
    SORTED_BLOCKS,
    TRIPS,
    rolling_columns,
    statement,
)
from curbside.plans.streams_sql import (
    STREAM_LOCATION_STATS,
    STREAM_RUNNING_TOP_LOCATIONS,
)

_BOROUGH_WINDOW = "PARTITION BY borough ORDER BY trip_no"

ROLLING_STATS_BACKFILL = statement(
    TRIPS,
    """filled AS (
        SELECT coalesce(borough, 'Unknown') AS borough, pickup_ts,
               coalesce(trip_distance, 0) AS trip_distance,
               coalesce(passenger_count, 0) AS passenger_count,
               coalesce(total_amount, 0) AS total_amount
        FROM yellow LEFT JOIN zone_lookup ON locationid = pulocationid WHERE year IS NOT NULL)""",
    """numbered AS (
        SELECT *, row_number() OVER (PARTITION BY borough
                   ORDER BY pickup_ts, trip_distance, passenger_count, total_amount) AS trip_no
        FROM filled)""",
    f"""SELECT borough, trip_no, pickup_ts, {rolling_columns("trip_distance", _BOROUGH_WINDOW)},
               {rolling_columns("passenger_count", _BOROUGH_WINDOW)},
               {rolling_columns("total_amount", _BOROUGH_WINDOW)}
        FROM numbered""",
)

RUNNING_TOP_LOCATIONS = statement(
    TRIPS,
    """numbered AS (
        SELECT *, row_number() OVER (ORDER BY pickup_ts, pulocationid, dolocationid) AS trip_no
        FROM yellow WHERE year IS NOT NULL)""",
    TOP_LOCATIONS_CTES,
    "SELECT * EXCLUDE (borough) FROM leaders",
)

TOP_LOCATIONS_BACKFILL = STREAM_RUNNING_TOP_LOCATIONS

LOCATION_STATS_BACKFILL = STREAM_LOCATION_STATS

BLOCK_SORT_BACKFILL = statement(
    SORTED_BLOCKS,
    "SELECT message_id, topic, arrival_no, block_no, block_position, event_time FROM blocks",
)
