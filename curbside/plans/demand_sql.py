"""DuckDB SQL equivalent of the feature table in :mod:`curbside.plans.demand`."""

from curbside.plans.common_sql import (
    JOIN_POI_LOOKUP,
    SITE_ZONES,
    TRIPS,
    WEATHER,
    poi_flags,
    statement,
)

DEMAND_FEATURES = statement(
    TRIPS,
    WEATHER,
    SITE_ZONES,
    """complete AS (
        SELECT *, if(service IN ('fhv', 'fhvhv'), 0, trip_distance) AS miles
        FROM trips JOIN weather USING (pickup_date)
        WHERE year = 2024 AND miles + pulocationid + dolocationid
            + avg_temp_c + precip_mm + wind_speed_km_h IS NOT NULL)""",
    f"""SELECT service, pickup_date, pulocationid, dolocationid, count(*) AS trip_count,
               avg(miles) AS trip_distance, avg(avg_temp_c) AS avg_temp_c,
               avg(precip_mm) AS precip_mm, avg(wind_speed_km_h) AS wind_speed_km_h,
               {poi_flags("avg({}::INT)")}
        FROM complete {JOIN_POI_LOOKUP} GROUP BY ALL""",
)
