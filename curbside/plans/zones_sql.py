"""DuckDB SQL equivalents of the queries in :mod:`curbside.plans.zones`."""

from curbside.plans.common_sql import POINTS, SITE_ZONES, VERTICES, ZONES, statement

LOAD_ZONE_SHAPES = statement(VERTICES, "SELECT * FROM vertices")

ZONE_AREA_CENTROID = statement(VERTICES, ZONES, "SELECT * FROM zones")

PROJECT_POI_POINTS = statement(
    POINTS, "SELECT * REPLACE (round(x, 3) AS x, round(y, 3) AS y) FROM points"
)

POI_IN_ZONES = statement(SITE_ZONES, "SELECT * FROM site_zones")

ZONE_POI_LOOKUP = statement(SITE_ZONES, "SELECT * FROM poi_lookup")
