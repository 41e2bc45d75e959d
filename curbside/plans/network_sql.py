"""DuckDB SQL equivalents of the plans in :mod:`curbside.plans.network`."""

from curbside.plans.common_sql import PERIOD_TRIPS, VERTICES, ZONES, statement


def _network_ctes(source_table: str, graph_id_expr: str) -> str:
    return f"""{PERIOD_TRIPS},
edges AS (
    SELECT {graph_id_expr} AS net, pulocationid AS src, dolocationid AS dst, count(*) AS trip_count
    FROM {source_table} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL),
links AS (
    SELECT DISTINCT net, unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM edges),
reached AS (
    SELECT DISTINCT net, here AS locationid, here AS origin FROM links
    UNION
    SELECT links.net, there, origin
    FROM reached JOIN links ON links.net = reached.net AND here = locationid WHERE origin < there),
members AS (
    SELECT net, locationid, min(origin) AS component_id,
           count(*) OVER (PARTITION BY net, min(origin)) AS component_size
    FROM reached GROUP BY net, locationid),
components AS (
    SELECT *, rank() OVER (PARTITION BY net ORDER BY component_size DESC, component_id) = 1
               AS is_largest
    FROM members),
core AS (
    SELECT net, locationid, zone_name, borough
    FROM components JOIN zone_shapes USING (locationid) WHERE is_largest
    QUALIFY objectid = max(objectid) OVER (PARTITION BY locationid)),
core_edges AS (
    SELECT edges.*, a.borough = 'Manhattan' AND b.borough = 'Manhattan' AS is_central
    FROM edges JOIN core a ON a.net = edges.net AND a.locationid = src
    JOIN core b ON b.net = edges.net AND b.locationid = dst)"""


_FULL_NETWORK = _network_ctes("yellow", "'all'")

# Power iteration on the dense transition matrix. Dangling nodes link to all zones uniformly.
_PAGERANK_CTES = """
weights AS (
    SELECT a.net, a.locationid AS src, b.locationid AS dst, e.trip_count,
           count(*) OVER outgoing AS size, sum(e.trip_count) OVER outgoing AS leaving
    FROM core a JOIN core b USING (net)
    LEFT JOIN core_edges e ON e.net = a.net AND e.src = a.locationid AND e.dst = b.locationid
    WINDOW outgoing AS (PARTITION BY a.net, a.locationid)),
moves AS (
    SELECT *, 0.15 / size + 0.85 * coalesce(coalesce(trip_count, 0) / leaving, 1 / size) AS chance
    FROM weights),
steps AS (
    SELECT net, src AS locationid, 0 AS step, 1 / size AS pagerank, false AS is_settled
    FROM moves WHERE src = dst
    UNION ALL
    SELECT steps.net, dst, step + 1, sum(pagerank * chance),
           sum(abs(sum(pagerank * chance) - max(pagerank) FILTER (src = dst)))
               OVER (PARTITION BY steps.net) < size / 1e6
    FROM steps JOIN moves ON moves.net = steps.net AND src = locationid
    WHERE NOT is_settled AND step < 100 GROUP BY steps.net, dst, step, size),
ranks AS (SELECT * FROM steps WHERE is_settled OR step = 100)"""

_SELECT_SCALED_EDGES = "SELECT src, dst, trip_count, 4 * trip_count / max(trip_count) OVER () AS scaled_weight"

OD_EDGES = statement(_FULL_NETWORK, "SELECT src, dst, trip_count FROM edges")

OD_VERTICES = statement(
    _FULL_NETWORK,
    VERTICES,
    ZONES,
    """SELECT locationid, zone_name, borough, centroid_lon, centroid_lat
       FROM (SELECT DISTINCT here AS locationid FROM links) LEFT JOIN zones USING (locationid)""",
)

ZONE_COMPONENTS = statement(_FULL_NETWORK, "SELECT * EXCLUDE (net) FROM components")

ZONE_NETWORK = statement(_FULL_NETWORK, f"{_SELECT_SCALED_EDGES} FROM core_edges")

BOROUGH_NETWORK = statement(
    _FULL_NETWORK, f"{_SELECT_SCALED_EDGES} FROM core_edges WHERE is_central"
)

TOP_DEGREE_ZONES = statement(
    _FULL_NETWORK,
    """degrees AS (
        SELECT locationid, zone_name,
               (SELECT count(*) FROM core_edges WHERE src = locationid)
                   + (SELECT count(*) FROM core_edges WHERE dst = locationid) AS degree
        FROM core)""",
    """SELECT (row_number() OVER (ORDER BY degree DESC, locationid))::INT AS place, *
       FROM degrees QUALIFY place <= 10""",
)

ZONE_PAGERANK = statement(
    _FULL_NETWORK, _PAGERANK_CTES, "SELECT locationid, pagerank FROM ranks"
)

TOP_PAGERANK_IN_BOROUGH = statement(
    _FULL_NETWORK,
    _PAGERANK_CTES,
    """SELECT (row_number() OVER (ORDER BY round(pagerank, 14) DESC, locationid))::INT AS place,
              locationid, zone_name, pagerank
       FROM ranks JOIN core USING (locationid) WHERE borough = 'Manhattan' QUALIFY place <= 5""",
)

PAGERANK_BY_PERIOD = statement(
    _network_ctes("period_trips", "period"),
    _PAGERANK_CTES,
    "SELECT net AS period, locationid, pagerank FROM ranks",
)
