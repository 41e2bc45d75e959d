"""Zone geometries, zone metrics and point-in-polygon spatial joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions import geometry
from curbside.functions.values import sum_or_zero
from curbside.operators.joins import broadcast_if_small
from curbside.operators.schema import (
    with_columns_evaluated_once,
    conform_to_schema,
    lowercase_columns,
)
from curbside.workspace import materialize

POI_CATEGORIES = ("art_gallery", "museum", "college", "high_school")

# Height of a band of the edge index. Thinner bands mean fewer edges per point, but a larger index.
BAND_METRES = 100.0


def zone_rings(shapes: DataFrame) -> DataFrame:
    """Explode shapes to one row per ``ring`` in degrees, with ``polygon_no`` and ``ring_no``.

    Ring 1 is the exterior ring. A shape without polygons produces one row with a null ring.
    """
    polygons = F.posexplode_outer(geometry.extract_polygons(F.col("shape_wkt")))
    rings = F.posexplode_outer(geometry.parse_rings(F.col("polygon")))
    return (
        shapes.select("*", polygons.alias("polygon_no", "polygon"))
        .select("*", rings.alias("ring_no", "ring"))
        .withColumns({name: F.col(name) + 1 for name in ("polygon_no", "ring_no")})
        .drop("shape_wkt", "polygon")
    )


def zone_vertices(shapes: DataFrame) -> DataFrame:
    """Return one row per vertex in the source WKT, in degrees and in Web Mercator metres."""
    longitude = F.col("vertex.x")
    latitude = F.col("vertex.y")
    x, y = geometry.to_mercator(longitude, latitude)
    return (
        zone_rings(shapes)
        .select("*", F.posexplode("ring").alias("index", "vertex"))
        .select(
            "objectid",
            "polygon_no",
            "ring_no",
            (F.col("index") + 1).alias("vertex_no"),
            "locationid",
            longitude.alias("longitude"),
            latitude.alias("latitude"),
            x.alias("x"),
            y.alias("y"),
        )
    )


def _latest_labels() -> list[Column]:
    return [
        F.max_by(label, "objectid").alias(label) for label in ("zone_name", "borough")
    ]


def zone_labels(shapes: DataFrame) -> DataFrame:
    """Return each zone's name and borough from its row with the highest ``objectid``."""
    return shapes.groupBy("locationid").agg(*_latest_labels())


def compute_zone_metrics(shapes: DataFrame, true_area: bool = False) -> DataFrame:
    """Compute each zone's labels, polygon count, area and centroid across all its shape rows.

    Holes are excluded. The area is measured in Web Mercator; ``true_area`` corrects for the
    projection's distortion at the zone's latitude. The centroid is computed by treating longitude
    and latitude as planar coordinates.
    """
    rings = (
        zone_rings(shapes)
        .withColumn("projected", geometry.project_ring(F.col("ring")))
        .withColumns(
            {
                "degrees": geometry.ring_area_and_centroid(F.col("ring")),
                "metres": geometry.ring_area_and_centroid(F.col("projected")),
            }
        )
    )
    is_exterior = F.col("ring_no") == 1
    sign = F.when(is_exterior, 1).otherwise(-1)
    weight = sign * F.col("degrees.area")
    zones = rings.groupBy("locationid").agg(
        *_latest_labels(),
        F.count_if(is_exterior).cast("int").alias("polygon_count"),
        (sum_or_zero(sign * F.col("metres.area")) / 1e6).alias("area_km2"),
        F.try_divide(F.sum(weight * F.col("degrees.x")), F.sum(weight)).alias(
            "centroid_lon"
        ),
        F.try_divide(F.sum(weight * F.col("degrees.y")), F.sum(weight)).alias(
            "centroid_lat"
        ),
    )
    if not true_area:
        return zones
    area_correction = F.pow(F.cos(F.radians(F.zeroifnull("centroid_lat"))), 2)
    return zones.withColumn("area_km2", F.col("area_km2") * area_correction)


def add_site_coordinates(sites: DataFrame) -> DataFrame:
    """Set each site's ``longitude`` and ``latitude`` and add its Web Mercator ``x, y``.

    Coordinates are parsed from ``the_geom``. The existing columns are used only when it is null.
    """
    sites = lowercase_columns(sites)
    if "the_geom" not in sites.columns and not {"longitude", "latitude"} <= set(
        sites.columns
    ):
        raise ValueError(
            "sites need a column the_geom, or the columns longitude and latitude"
        )
    sites = conform_to_schema(
        sites, {"the_geom": "string", "longitude": "double", "latitude": "double"}
    )
    wkt = F.col("the_geom")
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    wkt_longitude, wkt_latitude = geometry.parse_point(wkt)
    has_coordinates = longitude.isNotNull() & latitude.isNotNull()
    x, y = geometry.to_mercator(longitude, latitude)
    return sites.withColumns(
        {
            "longitude": F.when(wkt.isNotNull(), wkt_longitude).when(
                has_coordinates, longitude
            ),
            "latitude": F.when(wkt.isNotNull(), wkt_latitude).when(
                has_coordinates, latitude
            ),
        }
    ).withColumns({"x": x, "y": y})


def _build_band_index(shapes: DataFrame, band_metres: float) -> DataFrame:
    """Build a spatial index of polygon edges and their x bounds per horizontal band and zone."""
    bands = F.sequence(
        *(F.floor(F.col(y) / band_metres) for y in ("edge.y1", "edge.y2"))
    )
    return (
        zone_rings(shapes)
        .withColumn("ring", geometry.project_ring(F.col("ring")))
        .withColumn("edge", F.explode(geometry.ring_edges(F.col("ring"))))
        .withColumn("_band", F.explode(bands))
        .repartition("_band", "locationid")
        .groupBy("_band", "locationid", "objectid", "polygon_no")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.min(F.least("edge.x1", "edge.x2")).alias("west"),
            F.max(F.greatest("edge.x1", "edge.x2")).alias("east"),
        )
        .groupBy("_band", "locationid")
        .agg(
            F.collect_list("edges").alias("_polygons"),
            F.sum(F.size("edges")).alias("_edge_count"),
            F.min("west").alias("_west"),
            F.max("east").alias("_east"),
        )
    )


def join_points_to_zones(
    points: DataFrame, shapes: DataFrame, band_metres: float = BAND_METRES
) -> DataFrame:
    """Join points (``x``, ``y``) to their containing zones, one row per point and ``locationid``.

    Edges are indexed by horizontal band, so each point is tested only against the edges in its
    band, regardless of the zone's vertex count. If the index is small enough to broadcast, the
    points are not shuffled, so spatial skew does not affect the join.
    """
    index = materialize(_build_band_index(shapes, band_metres))
    edge_count = index.agg(sum_or_zero("_edge_count")).first()[0]
    x, y = F.col("x"), F.col("y")
    evaluated_points = with_columns_evaluated_once(points, {"x": x, "y": y})
    is_inside = (
        (F.floor(y / band_metres) == F.col("_band"))
        & x.between(F.col("_west"), F.col("_east"))
        & F.exists("_polygons", lambda edges: geometry.is_point_in_polygon(x, y, edges))
    )
    return evaluated_points.join(
        broadcast_if_small(index, edge_count), is_inside
    ).select(*points.columns, "locationid")


def build_poi_lookup(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """Build a lookup of ``is_<category>`` flags for each zone that contains a point of interest.

    The result is materialized because it is small and most callers join it twice.
    """
    category = F.col("category")
    points = (
        add_site_coordinates(sites)
        .filter(category.isin(*POI_CATEGORIES))
        .select(category, "x", "y")
    )
    return materialize(
        join_points_to_zones(points, shapes)
        .groupBy("locationid")
        .agg(
            *(
                F.bool_or(category == name).alias(f"is_{name}")
                for name in POI_CATEGORIES
            )
        )
    )
