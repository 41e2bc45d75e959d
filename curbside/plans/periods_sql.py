"""DuckDB SQL equivalents of the plans in :mod:`curbside.plans.periods`."""

from curbside.plans.common_sql import (
    JOIN_POI_LOOKUP,
    PERIOD_TRIPS,
    SITE_ZONES,
    VERTICES,
    WEATHER,
    ZONES,
    poi_flags,
    statement,
)

_CAPPED_TIP = "least(coalesce(tip_amount, 0), 500)"


def _density_query(metric: str, amount_expr: str) -> str:
    return statement(
        PERIOD_TRIPS,
        VERTICES,
        ZONES,
        """cells AS (
            SELECT *, unnest(['Pre-pandemic', 'Pandemic', 'Post-pandemic']) AS period
            FROM zones)""",
        f"""SELECT cells.period, locationid, coalesce(sum({amount_expr}), 0) AS total_{metric}, area_km2,
                   total_{metric} / nullif(area_km2, 0) AS {metric}_per_km2
            FROM cells LEFT JOIN period_trips t
                ON t.period = cells.period AND pulocationid = locationid
            GROUP BY cells.period, locationid, area_km2""",
    )


def _sum_positive_amounts(*columns: str) -> str:
    return ", ".join(
        f"coalesce(sum({col}) FILTER ({col} > 0), 0) AS {col}" for col in columns
    )


PERIOD_COMPARISON_REPORT = statement(
    PERIOD_TRIPS,
    WEATHER,
    f"""SELECT period, count(*) AS trip_count, count(holiday_date) AS holiday_trips,
               sum({_CAPPED_TIP}) AS tip_sum, avg(coalesce(total_amount, 0)) AS avg_total_amount,
               avg(coalesce(congestion_surcharge, 0)) AS avg_congestion_surcharge,
               avg(avg_temp_c) AS avg_temp_c
        FROM period_trips LEFT JOIN weather USING (pickup_date)
        LEFT JOIN holiday_dates ON holiday_date = pickup_date
        WHERE regexp_matches(source_file, '^yellow_tripdata_20(1[6-9]|2[0-5])') GROUP BY period""",
)

TRIPS_BY_HOUR = statement(
    PERIOD_TRIPS,
    "SELECT period, pickup_hour, count(*) AS trip_count FROM period_trips GROUP BY ALL",
)

CONGESTION_BY_HOUR = statement(
    PERIOD_TRIPS,
    """SELECT period, pickup_hour, avg(congestion_surcharge) AS avg_congestion_surcharge
       FROM period_trips GROUP BY ALL""",
)

HOURLY_TEMP_FARE = statement(
    PERIOD_TRIPS,
    WEATHER,
    """SELECT period, pickup_hour, avg(avg_temp_c) AS avg_temp_c,
              avg(total_amount) AS avg_total_amount
       FROM period_trips LEFT JOIN weather USING (pickup_date) GROUP BY ALL""",
)

FARE_BY_RATE_CODE = statement(
    PERIOD_TRIPS,
    """SELECT period, ratecodeid,
              ['Standard', 'JFK', 'Newark', 'Nassau/West.', 'Negotiated', 'Group Ride'][ratecodeid]
                  AS rate_label,
              avg(total_amount) AS avg_total_amount
       FROM period_trips WHERE ratecodeid BETWEEN 1 AND 6 GROUP BY ALL""",
)

REVENUE_COMPOSITION = statement(
    PERIOD_TRIPS,
    f"""SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, period, {_sum_positive_amounts("fare_amount")},
               sum(greatest({_CAPPED_TIP}, 0)) AS tip_amount,
               {_sum_positive_amounts("tolls_amount", "congestion_surcharge")},
               {_sum_positive_amounts("improvement_surcharge", "airport_fee")}
        FROM period_trips GROUP BY ALL""",
)

TIP_DENSITY = _density_query("tip", _CAPPED_TIP)

CONGESTION_DENSITY = _density_query("surcharge", "congestion_surcharge")

DAILY_HOLIDAY_VOLUME = statement(
    PERIOD_TRIPS,
    """SELECT pickup_date, period, count(*) AS trip_count, holiday_date IS NOT NULL AS is_holiday
       FROM period_trips LEFT JOIN holiday_dates ON holiday_date = pickup_date GROUP BY ALL""",
)

DAILY_RAIN_VOLUME = statement(
    PERIOD_TRIPS,
    WEATHER,
    """SELECT pickup_date, period, count(*) AS trip_count, avg(precip_mm) AS precip_mm
       FROM period_trips LEFT JOIN weather USING (pickup_date) GROUP BY ALL""",
)

POI_TRIP_SHARE = statement(
    PERIOD_TRIPS,
    SITE_ZONES,
    f"""shares AS (
        SELECT period, {poi_flags("100 * avg({}::INT)")}
        FROM period_trips {JOIN_POI_LOOKUP} GROUP BY period)""",
    "SELECT * FROM shares UNPIVOT (trip_percent FOR flag IN (COLUMNS(* EXCLUDE (period))))",
)
