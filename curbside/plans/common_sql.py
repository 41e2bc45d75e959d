"""Common table expressions (CTEs) shared by the jobs' DuckDB queries.

Constants are deliberately duplicated rather than imported, so the queries also verify the
library's values.
"""


def statement(*parts: str) -> str:
    """Combine CTEs and a final query into a single SQL statement."""
    *ctes, query = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{query}"


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN in the column with null.

    The check uses a string comparison because DuckDB may optimize away ``isnan`` when a file's
    statistics show only numbers.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def _cast_zone_id(column: str) -> str:
    return f"CASE WHEN {column} = trunc({column}) THEN try_cast({column} AS BIGINT) END AS {column}"


def _select_taxi_trips(service: str, prefix: str, *extra_columns: str) -> str:
    columns = [
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "passenger_count",
        "tolls_amount",
    ]
    columns += [
        "improvement_surcharge",
        "congestion_surcharge",
        "total_amount",
        *extra_columns,
    ]
    return f"""
    SELECT '{service}' AS service, source_file, {prefix}_pickup_datetime AS pickup_ts,
           {prefix}_dropoff_datetime AS dropoff_ts, pulocationid, dolocationid, ratecodeid,
           {", ".join(f"{nan_to_null(column)} AS {column}" for column in columns)}
    FROM {service}_trips"""


TRIPS = f"""
raw_trips AS ({_select_taxi_trips("yellow", "tpep", "airport_fee")}
    UNION ALL BY NAME {_select_taxi_trips("green", "lpep")}
    UNION ALL BY NAME
    SELECT 'fhv' AS service, source_file, pickup_datetime AS pickup_ts,
           dropoff_datetime AS dropoff_ts, {_cast_zone_id("pulocationid")}, {_cast_zone_id("dolocationid")}
    FROM fhv_trips
    UNION ALL BY NAME
    SELECT 'fhvhv' AS service, source_file, pickup_datetime AS pickup_ts,
           dropoff_datetime AS dropoff_ts, pulocationid, dolocationid, hvfhs_license_num,
           {nan_to_null("base_passenger_fare")} AS fare_amount
    FROM fhvhv_trips),
trips AS (
    SELECT *, year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
           hour(pickup_ts)::INT AS pickup_hour, pickup_ts::DATE AS pickup_date,
           (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 AS duration_seconds,
           CASE service WHEN 'yellow' THEN 2012 WHEN 'fhvhv' THEN 2019 ELSE 2016 END AS first_year
    FROM raw_trips),
yellow AS (SELECT * FROM trips WHERE service = 'yellow')"""

VALIDATED_TRIPS = f"""{TRIPS},
judged AS (
    SELECT *,
           len([y FOR y IN range(first_year, 2026) IF contains(source_file, y::VARCHAR)]) > 0
               AS in_loaded_file,
           NOT coalesce(
               pickup_ts IS NULL OR dropoff_ts IS NULL
               OR duration_seconds <= 0 OR duration_seconds > 86400
               OR year <= first_year OR year >= 2025
               OR trip_distance = 0 OR fare_amount < 0 OR tip_amount < 0 OR passenger_count > 6
               OR (passenger_count IS NULL AND service IN ('yellow', 'green'))
               OR pulocationid = dolocationid, false) AS is_kept
    FROM trips)"""

PERIOD_TRIPS = f"""{TRIPS},
period_trips AS (
    SELECT *, CASE WHEN year <= 2019 THEN 'Pre-pandemic' WHEN year <= 2021 THEN 'Pandemic'
                   ELSE 'Post-pandemic' END AS period
    FROM yellow WHERE year BETWEEN 2016 AND 2025)"""

WEATHER = f"""
weather AS (
    SELECT pickup_date, {nan_to_null("avg_temp_c")} AS avg_temp_c, {nan_to_null("precip_mm")} AS precip_mm,
           {nan_to_null("wind_speed_km_h")} AS wind_speed_km_h
    FROM daily_weather)"""

VERTICES = r"""
polygons AS (
    SELECT objectid, locationid, unnest(parts) AS text, generate_subscripts(parts, 1) AS polygon_no
    FROM (SELECT *, regexp_split_to_array(shape_wkt, '\)\s*\)\s*,') AS parts FROM zone_shapes)
    WHERE regexp_full_match(shape_wkt, '(MULTI)?POLYGON\s*\(\s*\([-0-9., ()]+\)\s*\)')),
rings AS (
    SELECT objectid, locationid, polygon_no, unnest(parts) AS text,
           generate_subscripts(parts, 1) AS ring_no
    FROM (SELECT *, regexp_split_to_array(text, '\)\s*,') AS parts FROM polygons)),
pairs AS (
    SELECT objectid, locationid, polygon_no, ring_no, unnest(parts) AS text,
           generate_subscripts(parts, 1) AS vertex_no
    FROM (SELECT *, regexp_extract_all(text, '[-0-9.]+ [-0-9.]+') AS parts FROM rings)),
vertices AS (
    SELECT objectid, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
           vertex_no::INT AS vertex_no, locationid,
           split_part(text, ' ', 1)::DOUBLE AS longitude,
           split_part(text, ' ', 2)::DOUBLE AS latitude,
           6378137 * radians(longitude) AS x,
           6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
    FROM pairs),
sides AS (
    SELECT *, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2,
           lead(longitude) OVER ring AS longitude2, lead(latitude) OVER ring AS latitude2
    FROM vertices WINDOW ring AS (PARTITION BY objectid, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL)"""

# Must follow VERTICES. Areas and moments use the trapezoid formula, with the origin shifted to a
# point near the zones.
ZONES = """
trapezoids AS (
    SELECT *, longitude + 74 AS u, longitude2 + 74 AS u2, latitude - 40.75 AS v,
           latitude2 - 40.75 AS v2
    FROM sides),
ring_sums AS (
    SELECT locationid, ring_no, if(ring_no = 1, 1, -1) AS counted,
           sum((x2 - x) * (y + y2 - 9950000) / 2) AS metres, sum((u2 - u) * (v + v2) / 2) AS area,
           -sum((v2 - v) * (u * u + u * u2 + u2 * u2) / 6) AS u_moment,
           sum((u2 - u) * (v * v + v * v2 + v2 * v2) / 6) AS v_moment
    FROM trapezoids GROUP BY locationid, objectid, polygon_no, ring_no),
zone_sums AS (
    SELECT locationid, count(*) FILTER (ring_no = 1) AS polygons,
           sum(counted * abs(metres)) / 1e6 AS km2, nullif(sum(counted * abs(area)), 0) AS degrees,
           sum(counted * sign(area) * u_moment) / degrees - 74 AS centroid_lon,
           sum(counted * sign(area) * v_moment) / degrees + 40.75 AS centroid_lat
    FROM ring_sums GROUP BY locationid),
zones AS (
    SELECT locationid, zone_name, borough, coalesce(polygons, 0)::INT AS polygon_count,
           coalesce(km2, 0) AS area_km2, centroid_lon, centroid_lat
    FROM zone_shapes LEFT JOIN zone_sums USING (locationid)
    QUALIFY objectid = max(objectid) OVER (PARTITION BY locationid))"""

POINTS = rf"""
site_texts AS (
    SELECT *, regexp_extract(the_geom, 'POINT\s*\(\s*(-?\d+\.\d+)\s+(-?\d+\.\d+)\s*\)',
                             ['lon', 'lat']) AS found,
           {nan_to_null("longitude")} + {nan_to_null("latitude")} IS NOT NULL AS has_both
    FROM poi_sites),
site_degrees AS (
    SELECT site_id, category,
           CASE WHEN the_geom IS NOT NULL THEN try_cast(found.lon AS DOUBLE)
                WHEN has_both THEN longitude END AS longitude,
           CASE WHEN the_geom IS NOT NULL THEN try_cast(found.lat AS DOUBLE)
                WHEN has_both THEN latitude END AS latitude
    FROM site_texts),
points AS (
    SELECT *, CASE WHEN abs(longitude) <= 180 AND abs(latitude) < 90
                   THEN 6378137 * radians(longitude) END AS x,
           CASE WHEN abs(longitude) <= 180 AND abs(latitude) < 90
                THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y
    FROM site_degrees)"""

CATEGORIES = ("art_gallery", "museum", "college", "high_school")

SITE_ZONES = f"""{VERTICES}, {POINTS},
ring_tests AS (
    SELECT site_id, category, locationid, objectid, polygon_no, ring_no,
           count(*) FILTER ((s.y > p.y) <> (y2 > p.y)
               AND p.x < s.x + (x2 - s.x) * (p.y - s.y) / (y2 - s.y)) % 2 = 1 AS is_within,
           bool_or((x2 - s.x) * (p.y - s.y) = (y2 - s.y) * (p.x - s.x)
               AND p.x BETWEEN least(s.x, x2) AND greatest(s.x, x2)) AS is_on_ring
    FROM points p JOIN sides s ON p.y BETWEEN least(s.y, y2) AND greatest(s.y, y2)
    GROUP BY ALL),
site_zones AS (
    SELECT DISTINCT site_id, locationid, category FROM ring_tests
    GROUP BY site_id, category, locationid, objectid, polygon_no
    HAVING bool_or(ring_no = 1 AND is_within)
       AND NOT bool_or(is_on_ring OR (ring_no > 1 AND is_within))),
poi_lookup AS (
    SELECT locationid, {", ".join(f"bool_or(category = '{c}') AS is_{c}" for c in CATEGORIES)}
    FROM site_zones WHERE category IN {CATEGORIES} GROUP BY locationid)"""

JOIN_POI_LOOKUP = """
    LEFT JOIN poi_lookup p ON p.locationid = pulocationid
    LEFT JOIN poi_lookup d ON d.locationid = dolocationid"""


def poi_flags(template: str = "{}") -> str:
    """Return SQL for the eight pickup and dropoff POI flags, each wrapped in ``template``.

    The query must include JOIN_POI_LOOKUP.
    """
    return ", ".join(
        template.format(f"coalesce({alias}.is_{category}, false)")
        + f" AS is_{category}_{alias}"
        for alias in "pd"
        for category in CATEGORIES
    )


def json_number(field: str) -> str:
    """Return SQL that extracts a JSON payload field as a finite number, or null if invalid."""
    value = f"try_cast(body ->> '{field}' AS DOUBLE)"
    is_number = f"json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END AS {field}"


def json_time(field: str) -> str:
    """Return SQL that parses a JSON payload field as an ISO timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"
    text = f"(body ->> '{field}')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def bodies(table: str) -> str:
    """Return a CTE that parses each message's payload into a JSON ``body``, null if malformed."""
    return rf"""
bodies AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                    AND regexp_replace(payload, '"([^"\\]|\\.)*"', '', 'g') NOT ILIKE '%inf%'
                   THEN try_cast(payload AS JSON) END AS body
    FROM {table})"""


TRIP_MESSAGES = f"""{bodies("trip_messages")},
fields AS (
    SELECT message_id, topic, body IS NOT NULL AS is_readable,
           CASE WHEN body IS NOT NULL THEN coalesce(
               {json_time("pickup_datetime")}, {json_time("tpep_pickup_datetime")},
               {json_time("request_datetime")}, arrived_at) END AS event_time,
           {json_number("pulocationid")}, {json_number("dolocationid")},
           {json_number("trip_distance")}, {json_number("passenger_count")},
           {json_number("total_amount")}
    FROM bodies),
decoded AS (SELECT * REPLACE ({_cast_zone_id("pulocationid")}, {_cast_zone_id("dolocationid")}) FROM fields),
readable AS (SELECT * FROM decoded WHERE is_readable)"""

SORTED_BLOCKS = f"""{TRIP_MESSAGES},
arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY message_id) AS arrival_no,
           (arrival_no + 99) // 100 AS block_no
    FROM readable),
blocks AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, block_no
                                  ORDER BY event_time, message_id))::INT AS block_position
    FROM arrivals QUALIFY count(*) OVER (PARTITION BY topic, block_no) = 100)"""

# Must follow a CTE named ``numbered`` that provides trips with a ``trip_no`` column.
TOP_LOCATIONS_CTES = """
visits AS (
    SELECT trip_no, unnest(['pickup', 'dropoff']) AS zone_role,
           unnest([pulocationid, dolocationid]) AS locationid
    FROM numbered),
so_far AS (
    SELECT marks.trip_no AS trips_seen, zone_role, locationid, count(*) AS trip_count,
           min(visits.trip_no) AS first_seen
    FROM numbered marks JOIN visits ON visits.trip_no <= marks.trip_no
    WHERE marks.trip_no % 1000 = 0 GROUP BY ALL),
leaders AS (
    SELECT trips_seen, zone_role, (row_number() OVER (PARTITION BY trips_seen, zone_role
               ORDER BY trip_count DESC, first_seen))::INT AS place,
           coalesce(locationid::VARCHAR, 'Unknown') AS zone_label,
           coalesce(borough, 'Unknown') AS borough, trip_count
    FROM so_far LEFT JOIN zone_lookup USING (locationid) QUALIFY place <= 10)"""

VECTORS = f"""{bodies("meter_messages")},
readings AS (
    SELECT message_id, topic, arrived_at, {json_number("trip_distance")},
           {json_number("fare_amount")}, {json_number("passenger_count")},
           (epoch_us({json_time("dropoff_datetime")})
               - epoch_us({json_time("pickup_datetime")})) / 6e7 AS minutes,
           {json_number("tip_amount")}
    FROM bodies),
vectors AS (
    SELECT * REPLACE (coalesce(tip_amount, 0) AS tip_amount) FROM readings
    WHERE trip_distance + fare_amount + passenger_count + minutes IS NOT NULL)"""


def rolling_columns(measure: str, window: str, condition: str = "true") -> str:
    """Return SQL for a measure's rolling mean, standard deviation and row count over 100 rows."""
    frame = f"OVER ({window} ROWS 99 PRECEDING)"
    statistics = {
        "mean": f"avg({measure}) {frame}",
        "std": f"coalesce(stddev_samp({measure}) {frame}, 0)",
        "count": f"(count(*) {frame})::INT",
    }
    return ", ".join(
        f"CASE WHEN {condition} THEN {expr} END AS {measure}_{name}"
        for name, expr in statistics.items()
    )
