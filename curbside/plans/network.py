"""Graph analysis of the origin-destination network of yellow taxi trips.

The network's *core* is its largest connected component, restricted to zones that have a geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import graph
from curbside.operators.ordering import top_k_per_group
from curbside.operators.periods import (
    PANDEMIC_PERIODS,
    Periods,
    label_periods,
    years_in_periods,
)
from curbside.operators.spatial import compute_zone_metrics, zone_labels
from curbside.sources.parquet_tables import save_table
from curbside.sources.tables import load_table, load_yellow
from curbside.workspace import materialize, resolve_output_dir

CENTRAL_BOROUGH = "Manhattan"

_MAP_COLUMNS = ("locationid", "zone_name", "borough", "centroid_lon", "centroid_lat")


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.count_routes(load_yellow(spark, data_dir))


def _load_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_labels(load_table(spark, data_dir, "zone_shapes"))


def od_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per origin-destination pair."""
    return _load_edges(spark, data_dir).drop("graph")


def od_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones in the network with their name, borough and centroid."""
    zones = compute_zone_metrics(load_table(spark, data_dir, "zone_shapes")).select(
        *_MAP_COLUMNS
    )
    vertices = (
        graph.edge_endpoints(_load_edges(spark, data_dir))
        .select("locationid")
        .distinct()
    )
    return vertices.join(zones, "locationid", "left")


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's connected components and flag the largest."""
    return graph.connected_components(materialize(_load_edges(spark, data_dir))).drop(
        "graph"
    )


def zone_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shapes: str | None = None,
) -> DataFrame:
    """Write the core for plotting: ``edges`` with scaled weights and ``zones`` with degrees."""
    output = resolve_output_dir(spark, output_dir)
    zone_shapes = load_table(spark, data_dir, "zone_shapes", shapes)
    core = graph.network_core(_load_edges(spark, data_dir), zone_shapes)
    zones = graph.degrees(core).join(compute_zone_metrics(zone_shapes), "locationid")
    save_table(zones.select(*_MAP_COLUMNS, "degree"), f"{output}/zones")
    return save_table(graph.scale_weights(core.edges).drop("graph"), f"{output}/edges")


def borough_network(
    spark: SparkSession, data_dir: str, borough: str = CENTRAL_BOROUGH
) -> DataFrame:
    """Filter the core to one borough and rescale its edge weights."""
    zones = _load_zone_labels(spark, data_dir).filter(F.col("borough") == borough)
    network = graph.network_core(_load_edges(spark, data_dir), zones)
    return graph.scale_weights(network.edges).drop("graph")


def top_degree_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` zones in the core by degree."""
    zones = _load_zone_labels(spark, data_dir)
    degrees = graph.degrees(graph.network_core(_load_edges(spark, data_dir), zones))
    top_k = top_k_per_group(
        degrees.join(zones, "locationid"), [F.desc("degree"), "locationid"], k
    )
    return top_k.select("place", "locationid", "zone_name", "degree")


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each zone in the core, weighted by trip count."""
    core = graph.network_core(
        _load_edges(spark, data_dir), _load_zone_labels(spark, data_dir)
    )
    return graph.pagerank(core).drop("graph")


def top_pagerank_in_borough(
    spark: SparkSession, data_dir: str, borough: str = CENTRAL_BOROUGH, k: int = 5
) -> DataFrame:
    """Return a borough's top ``k`` zones by citywide PageRank."""
    zones = _load_zone_labels(spark, data_dir).filter(F.col("borough") == borough)
    # Round so that floating-point differences caused by summation order count as ties.
    order = [F.round("pagerank", 14).desc(), "locationid"]
    top_k = top_k_per_group(
        zone_pagerank(spark, data_dir).join(zones, "locationid"), order, k
    )
    return top_k.select("place", "locationid", "zone_name", "pagerank")


def pagerank_by_period(
    spark: SparkSession, data_dir: str, periods: Periods = PANDEMIC_PERIODS
) -> DataFrame:
    """Compute zone PageRank on a separate graph for each period."""
    trips = label_periods(
        load_yellow(spark, data_dir, years_in_periods(periods)), periods
    )
    core = graph.network_core(
        graph.count_routes(trips, F.col("period")), _load_zone_labels(spark, data_dir)
    )
    return graph.pagerank(core).withColumnRenamed("graph", "period")
