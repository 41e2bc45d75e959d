"""Zone geometries and the points of interest (POIs) within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import spatial
from curbside.sources.tables import list_landing_files, load_table
from curbside.sources.text_files import read_site_lists


def load_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone polygons and project every vertex to Web Mercator."""
    return spatial.zone_vertices(load_table(spark, data_dir, "zone_shapes"))


def zone_area_centroid(
    spark: SparkSession, data_dir: str, true_area: bool = False
) -> DataFrame:
    """Compute the area and centroid of each zone."""
    return spatial.compute_zone_metrics(
        load_table(spark, data_dir, "zone_shapes"), true_area
    )


def project_poi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each POI's coordinates to Web Mercator, rounded to the millimetre."""
    points = spatial.add_site_coordinates(load_table(spark, data_dir, "poi_sites"))
    rounded_coords = [F.round(axis, 3).alias(axis) for axis in ("x", "y")]
    return points.select(
        "site_id", "category", "longitude", "latitude", *rounded_coords
    )


def poi_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each POI to the zone that contains it."""
    points = spatial.add_site_coordinates(load_table(spark, data_dir, "poi_sites"))
    joined_df = spatial.join_points_to_zones(
        points, load_table(spark, data_dir, "zone_shapes")
    )
    return joined_df.select("site_id", "locationid", "category")


def zone_poi_lookup(
    spark: SparkSession,
    data_dir: str,
    sites: str | None = None,
    shapes: str | None = None,
) -> DataFrame:
    """Build a lookup table of the POI categories in each zone."""
    return spatial.build_poi_lookup(
        load_table(spark, data_dir, "poi_sites", sites),
        load_table(spark, data_dir, "zone_shapes", shapes),
    )


def listed_sites_per_zone(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Count the entries in the landing directory's POI lists by zone and category."""
    points = spatial.add_site_coordinates(
        read_site_lists(list_landing_files(spark, landing or data_dir))
    )
    joined_df = spatial.join_points_to_zones(
        points, load_table(spark, data_dir, "zone_shapes")
    )
    return joined_df.groupBy("locationid", "category").agg(
        F.count("*").alias("site_count")
    )
