"""DuckDB SQL equivalents of the jobs in :mod:`curbside.plans.enrichment`."""

from curbside.plans.common_sql import (
    JOIN_POI_LOOKUP,
    VALIDATED_TRIPS,
    SITE_ZONES,
    WEATHER,
    poi_flags,
    statement,
)

_ENRICHED = f"""{VALIDATED_TRIPS}, {WEATHER},
enriched AS (
    SELECT *, holiday_date IS NOT NULL AS is_holiday
    FROM judged LEFT JOIN weather USING (pickup_date)
    LEFT JOIN holiday_dates ON holiday_date = pickup_date)"""

ENRICH_YELLOW_HOLIDAY_WEATHER = statement(
    _ENRICHED,
    """SELECT year, pickup_ts, dropoff_ts, pulocationid, dolocationid, pickup_date, is_holiday,
              holiday_name, avg_temp_c, precip_mm
       FROM enriched WHERE service = 'yellow' AND year BETWEEN 2016 AND 2024""",
)

ENRICH_SERVICES_HOLIDAY_WEATHER = statement(
    _ENRICHED,
    """SELECT service, year, pickup_ts, dropoff_ts, pickup_date, is_holiday, holiday_name,
              coalesce(avg_temp_c, -9999) AS avg_temp_c, coalesce(precip_mm, 0) AS precip_mm,
              wind_speed_km_h
       FROM enriched WHERE year BETWEEN first_year AND 2025""",
)

ENRICH_POI_FLAGS = statement(
    VALIDATED_TRIPS,
    SITE_ZONES,
    f"""SELECT service, year, pickup_ts, pulocationid, dolocationid, {poi_flags()}
        FROM trips {JOIN_POI_LOOKUP} WHERE year IS NOT NULL""",
)

CURATE_AND_ENRICH = statement(
    _ENRICHED,
    SITE_ZONES,
    f"""SELECT service, year, count(*) AS trip_count, count(holiday_date) AS holiday_trips,
               count(*) - count(avg_temp_c) AS trips_without_temp, avg(avg_temp_c) AS avg_temp_c,
               count(p.locationid) AS poi_pickups, count(d.locationid) AS poi_dropoffs
        FROM enriched {JOIN_POI_LOOKUP} WHERE in_loaded_file AND is_kept GROUP BY ALL""",
)

ENRICHED_TABLE_CHECK = statement(
    _ENRICHED,
    """SELECT is_holiday, count(*) AS trip_count, count(avg_temp_c) AS temp_count,
              count(precip_mm) AS precip_count
       FROM enriched WHERE service = 'yellow' AND year BETWEEN 2016 AND 2024 GROUP BY ALL""",
)
