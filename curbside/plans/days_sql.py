"""DuckDB SQL equivalents of the jobs in :mod:`curbside.plans.days`."""

from curbside.plans.common_sql import TRIPS, WEATHER, nan_to_null, statement

_DAILY_TRIPS = f"""{TRIPS}, {WEATHER},
days AS (
    SELECT year, pickup_date, holiday_name, avg_temp_c, precip_mm, count(*) AS trip_count
    FROM yellow LEFT JOIN weather USING (pickup_date)
    LEFT JOIN holiday_dates ON holiday_date = pickup_date
    WHERE year IN (2018, 2020, 2022) GROUP BY ALL),
measured AS (
    SELECT * FROM days UNPIVOT INCLUDE NULLS (value FOR measure IN (avg_temp_c, precip_mm)))"""

_HOLIDAYS = """
dates AS (
    SELECT day::DATE AS d, strftime(day, '%m-%d') AS fixed,
           strftime(day, '%m %a ') || (day(day) + 6) // 7 AS moving
    FROM range(DATE '2011-01-01', DATE '2026-01-01', INTERVAL 1 DAY) calendar(day)),
holidays AS (
    SELECT d, CASE
        WHEN fixed = '01-01' THEN 'New Year''s Day'
        WHEN moving = '01 Mon 3' THEN 'Martin Luther King Jr. Day'
        WHEN fixed = '02-12' THEN 'Lincoln''s Birthday'
        WHEN moving = '02 Mon 3' THEN 'Washington''s Birthday'
        WHEN moving LIKE '05 Mon _' AND month(d + 7) = 6 THEN 'Memorial Day'
        WHEN fixed = '06-19' AND year(d) >= 2021 THEN 'Juneteenth'
        WHEN fixed = '07-04' THEN 'Independence Day'
        WHEN moving = '09 Mon 1' THEN 'Labor Day'
        WHEN moving = '10 Mon 2' THEN 'Columbus Day'
        WHEN lag(moving) OVER (ORDER BY d) = '11 Mon 1' THEN 'Election Day'
        WHEN fixed = '11-11' THEN 'Veterans Day'
        WHEN moving = '11 Thu 4' THEN 'Thanksgiving Day'
        WHEN fixed = '12-25' THEN 'Christmas Day' END AS name
    FROM dates QUALIFY name IS NOT NULL),
days_off AS (
    SELECT d AS holiday_date, name AS holiday_name, false AS is_observed FROM holidays
    UNION ALL
    SELECT if(isodow(d) = 6, d - 1, d + 1), name || ' (observed)', true
    FROM holidays WHERE isodow(d) > 5)"""

HOLIDAY_CALENDAR = statement(
    TRIPS,
    _HOLIDAYS,
    """SELECT holiday_date, holiday_name, is_observed, count(pickup_date) AS trip_count
       FROM days_off LEFT JOIN yellow ON pickup_date = holiday_date
       WHERE year(holiday_date) BETWEEN 2012 AND 2024 GROUP BY ALL""",
)

HOLIDAY_TRIP_COUNTS = statement(
    TRIPS,
    """SELECT holiday_date IS NOT NULL AS is_holiday, count(*) AS trip_count
       FROM yellow LEFT JOIN holiday_dates ON holiday_date = pickup_date
       WHERE year IS NOT NULL GROUP BY ALL""",
)

PUBLIC_HOLIDAY_TRIPS = statement(
    TRIPS,
    _HOLIDAYS,
    """SELECT service, year, holiday_name, count(*) AS trip_count
       FROM trips JOIN days_off ON pickup_date = holiday_date
       WHERE year BETWEEN 2012 AND 2025 GROUP BY ALL""",
)

TOP_HOLIDAYS = statement(
    _DAILY_TRIPS,
    """SELECT year, (row_number() OVER (
                  PARTITION BY year ORDER BY total DESC, holiday_name))::INT AS place,
              holiday_name, total::BIGINT AS trip_count
       FROM (SELECT year, holiday_name, sum(trip_count) AS total FROM days GROUP BY ALL)
       WHERE holiday_name IS NOT NULL QUALIFY place <= 5""",
)

HOLIDAY_SQL_REPORT = statement(
    _DAILY_TRIPS,
    """SELECT year, CASE year WHEN 2018 THEN 'Pre-pandemic' WHEN 2020 THEN 'During pandemic'
                              ELSE 'Post-pandemic' END AS pandemic_period,
              holiday_name IS NOT NULL AS is_holiday, sum(trip_count)::BIGINT AS trip_count
       FROM days GROUP BY ALL""",
)

DAILY_WEATHER_DEMAND = statement(
    _DAILY_TRIPS,
    "SELECT pickup_date, avg_temp_c, precip_mm AS avg_precip_mm, trip_count FROM days",
)

# Compute the p-value by integrating the density of r under the null hypothesis of no correlation,
# using Simpson's rule with the substitution r = cos(a).
WEATHER_CORRELATION = statement(
    _DAILY_TRIPS,
    f"""correlations AS (
        SELECT year, measure, count(value) AS day_count,
               if(day_count >= 3, {nan_to_null("corr(trip_count, value)")}, NULL) AS correlation
        FROM measured GROUP BY year, measure)""",
    """steps AS (
        SELECT *, acos(least(abs(correlation), 1)) AS angle, unnest(range(20001)) AS step
        FROM correlations)""",
    """weighted AS (
        SELECT *, step / 20000 AS part,
               CASE WHEN correlation IS NULL THEN NULL WHEN step IN (0, 20000) THEN 1
                    ELSE 2 + 2 * (step % 2) END AS weight
        FROM steps)""",
    """SELECT year, measure, day_count, correlation,
              sum(weight * angle * pow(sin(angle * part), day_count - 3))
                  / sum(weight * pi() / 2 * pow(sin(pi() / 2 * part), day_count - 3)) AS p_value
       FROM weighted GROUP BY ALL""",
)

WEATHER_TREND = statement(
    _DAILY_TRIPS,
    f"""SELECT year, measure, count(value) AS day_count,
               {nan_to_null("regr_slope(trip_count, value)")} AS slope,
               {nan_to_null("regr_intercept(trip_count, value)")} AS intercept
        FROM measured GROUP BY year, measure""",
)

DESCRIBE_WEATHER = statement(
    TRIPS,
    WEATHER,
    """measured AS (
        SELECT * FROM (SELECT avg_temp_c, precip_mm FROM yellow JOIN weather USING (pickup_date)
                       WHERE year BETWEEN 2016 AND 2024)
        UNPIVOT (value FOR measure IN (avg_temp_c, precip_mm)))""",
    """SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
              stddev_samp(value) AS std_value, min(value) AS min_value,
              quantile_disc(value, 0.25) AS q25, quantile_disc(value, 0.5) AS q50,
              quantile_disc(value, 0.75) AS q75, max(value) AS max_value
       FROM (VALUES ('avg_temp_c'), ('precip_mm')) names(measure) LEFT JOIN measured USING (measure)
       GROUP BY measure""",
)
