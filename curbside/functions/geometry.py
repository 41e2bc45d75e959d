"""Planar geometry expressions on coordinate arrays.

A vertex is ``struct<x, y>``, a ring is a closed array of vertices, and an edge is
``struct<x1, y1, x2, y2>``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.values import DECIMAL_NUMBER

# Radius of the Web Mercator (EPSG:3857) sphere.
EARTH_RADIUS_M = 6378137.0

# WKT point as used in the site lists: longitude, then latitude, both with a fractional part.
POINT_PATTERN = r"POINT\s*\(\s*(-?\d+\.\d+)\s+(-?\d+\.\d+)\s*\)"


def _list_pattern(item_pattern: str) -> str:
    # The possessive quantifier keeps the regex engine from recursing once per vertex.
    return rf"\s*\({item_pattern}(?:,{item_pattern})*+\)\s*"


_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"\s*{DECIMAL_NUMBER}\s+{DECIMAL_NUMBER}\s*")
)
_WKT_PATTERN = rf"(?i)\A\s*(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_list_pattern(_POLYGON_PATTERN)})\z"


def parse_point(text: Column) -> tuple[Column, Column]:
    """Parse the first WKT point into longitude and latitude; both are null if none matches."""
    longitude, latitude = (
        F.regexp_extract(text, POINT_PATTERN, group) for group in (1, 2)
    )
    return longitude.try_cast("double"), latitude.try_cast("double")


def extract_polygons(wkt: Column) -> Column:
    """The polygons of a WKT ``POLYGON`` or ``MULTIPOLYGON``; null for any other text."""
    ring_list_pattern = r"\((?:\s*\([^()]*\)\s*,?)++\)"
    return F.when(
        wkt.rlike(_WKT_PATTERN), F.regexp_extract_all(wkt, F.lit(ring_list_pattern), 0)
    )


def parse_rings(polygon_text: Column) -> Column:
    """Parse a polygon's rings in WKT order: the exterior ring, then any holes."""

    def to_vertex(pair: Column) -> Column:
        return F.struct(
            pair[0].cast("double").alias("x"), pair[1].cast("double").alias("y")
        )

    def parse_ring(text: Column) -> Column:
        pattern = F.lit(r"\S+")
        pairs = F.transform(
            F.split(text, ","), lambda pair: F.regexp_extract_all(pair, pattern, 0)
        )
        return F.transform(pairs, to_vertex)

    return F.transform(
        F.regexp_extract_all(polygon_text, F.lit(r"\(([^()]*)\)")), parse_ring
    )


def to_mercator(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project degrees to Web Mercator metres; both are null if out of range or at a pole."""
    in_bounds = (F.abs(longitude) <= 180) & (F.abs(latitude) < 90)
    x = F.radians(longitude) * EARTH_RADIUS_M
    y = F.log(F.tan(F.radians(latitude) / 2 + math.pi / 4)) * EARTH_RADIUS_M
    return F.when(in_bounds, x), F.when(in_bounds, y)


def from_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Web Mercator metres to longitude and latitude."""
    return F.degrees(x / EARTH_RADIUS_M), F.degrees(F.atan(F.sinh(y / EARTH_RADIUS_M)))


def project_ring(ring: Column, inverse: bool = False) -> Column:
    """Project a ring to Web Mercator, or back to degrees if ``inverse`` is set."""
    projection = from_mercator if inverse else to_mercator

    def project_vertex(vertex: Column) -> Column:
        x, y = projection(vertex["x"], vertex["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(ring, project_vertex)


def ring_edges(ring: Column) -> Column:
    """Return the edges between consecutive vertices, wrapping from the last to the first."""

    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        return F.struct(
            start["x"].alias("x1"),
            start["y"].alias("y1"),
            end["x"].alias("x2"),
            end["y"].alias("y2"),
        )

    return F.transform(ring, build_edge)


def ring_area_and_centroid(ring: Column) -> Column:
    """Compute a ring's area and centroid as ``struct<area, x, y>``, for either winding order.

    The shoelace sums are relative to the first vertex to avoid precision loss on large coordinates.
    """
    origin_x, origin_y = ring[0]["x"], ring[0]["y"]

    def accumulate_edge(acc: Column, edge: Column) -> Column:
        x1 = edge["x1"] - origin_x
        y1 = edge["y1"] - origin_y
        x2 = edge["x2"] - origin_x
        y2 = edge["y2"] - origin_y
        cross = x1 * y2 - x2 * y1
        return F.array(
            acc[0] + cross, acc[1] + (x1 + x2) * cross, acc[2] + (y1 + y2) * cross
        )

    def finalize(acc: Column) -> Column:
        return F.struct(
            (F.abs(acc[0]) / 2).alias("area"),
            (origin_x + F.try_divide(acc[1], acc[0] * 3)).alias("x"),
            (origin_y + F.try_divide(acc[2], acc[0] * 3)).alias("y"),
        )

    return F.aggregate(
        ring_edges(ring), F.array_repeat(F.lit(0.0), 3), accumulate_edge, finalize
    )


def is_point_in_polygon(x: Column, y: Column, edges: Column) -> Column:
    """Test point-in-polygon by ray casting (even-odd rule); boundary points count as outside.

    ``edges`` only needs the exterior and hole edges whose y range includes the point's ``y``.
    """

    def cross_product(edge: Column) -> Column:
        dx = edge["x2"] - edge["x1"]
        dy = edge["y2"] - edge["y1"]
        return dx * (y - edge["y1"]) - dy * (x - edge["x1"])

    def crosses_ray(edge: Column) -> Column:
        spans_y = (edge["y1"] > y) != (edge["y2"] > y)
        return spans_y & ((cross_product(edge) > 0) == (edge["y2"] > edge["y1"]))

    def contains_point(edge: Column) -> Column:
        in_x_range = (x - edge["x1"]) * (x - edge["x2"]) <= 0
        in_y_range = (y - edge["y1"]) * (y - edge["y2"]) <= 0
        return in_y_range & in_x_range & (cross_product(edge) == 0)

    return (F.size(F.filter(edges, crosses_ray)) % 2 == 1) & ~F.exists(
        edges, contains_point
    )
