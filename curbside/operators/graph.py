"""The network of trips between zones.

Edges are ``(graph, src, dst, trip_count)`` and vertices ``(graph, locationid)``. The ``graph``
column names a network, so that several, such as one per period, are solved in the same jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from curbside.functions.values import sum_or_zero
from curbside.operators.components import component_roots
from curbside.operators.joins import broadcast_if_small
from curbside.workspace import materialize, store

VERTEX_KEYS = ["graph", "locationid"]
EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Network:
    """Vertices and the edges between them; a vertex may have no edge."""

    vertices: DataFrame
    edges: DataFrame


def count_routes(trips: DataFrame, graph: Column | str = "all") -> DataFrame:
    """A directed edge per pickup and dropoff zone pair, weighted by its trips."""
    return (
        trips.filter(
            F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
        )
        .groupBy(
            F.lit(graph).alias("graph"),
            F.col("pulocationid").alias("src"),
            F.col("dolocationid").alias("dst"),
        )
        .agg(F.count("*").alias("trip_count"))
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """A vertex row for either end of every edge."""
    return edges.select("graph", F.explode(F.array("src", "dst")).alias("locationid"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Every vertex with ``component_id`` (its smallest zone), ``component_size``, ``is_largest``.

    Direction is ignored. Of equally large components the one with the smallest id is the largest.
    """
    members = component_roots(edges, ["graph"]).withColumnRenamed(
        "vertex", "locationid"
    )
    components = members.groupBy("graph", "root").agg(
        F.min("locationid").alias("component_id"), F.count("*").alias("component_size")
    )
    size_then_id = F.struct(-F.col("component_size"), "component_id")
    largest = components.groupBy("graph").agg(
        F.min_by("root", size_then_id).alias("largest")
    )
    return members.join(components.join(largest, "graph"), ["graph", "root"]).select(
        *VERTEX_KEYS,
        "component_id",
        "component_size",
        (F.col("root") == F.col("largest")).alias("is_largest"),
    )


def induced_subgraph(edges: DataFrame, vertices: DataFrame) -> Network:
    """These vertices, and the edges that have both ends among them."""
    vertices = vertices.select(*VERTEX_KEYS)
    kept = edges
    for end in ("src", "dst"):
        kept = kept.join(vertices.toDF("graph", end), ["graph", end], "left_semi")
    return Network(vertices, kept.select(*edges.columns))


def network_core(edges: DataFrame, zones: DataFrame) -> Network:
    """The largest component, then cut down to ``zones``; what the cut disconnects still stays."""
    edges = materialize(edges)
    largest = connected_components(edges).filter("is_largest").select(*VERTEX_KEYS)
    return induced_subgraph(
        edges, materialize(largest.join(zones, "locationid", "left_semi"))
    )


def scale_weights(edges: DataFrame, widest: float = 4.0) -> DataFrame:
    """Add ``scaled_weight``, a line width at which each graph's heaviest edge is ``widest``."""
    heaviest = edges.groupBy("graph").agg(F.max("trip_count").alias("heaviest"))
    scaled = F.col("trip_count") / F.col("heaviest") * widest
    return (
        edges.join(heaviest, "graph")
        .withColumn("scaled_weight", scaled)
        .drop("heaviest")
    )


def degrees(network: Network) -> DataFrame:
    """Incoming plus outgoing edges of each vertex; a self-loop counts twice."""
    mentions = edge_endpoints(network.edges).unionByName(network.vertices)
    return mentions.groupBy(*VERTEX_KEYS).agg((F.count("*") - 1).alias("degree"))


def pagerank(
    network: Network,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
) -> DataFrame:
    """Weighted PageRank, with the rank of dead ends spread evenly.

    A graph of N vertices stops once an iteration changes it by less than N times ``tolerance``.
    Ranks and edges stay distributed; only two numbers per graph are fetched per iteration.
    """
    stored = store(_build_transitions(network))
    counts = [F.count_if("is_own"), F.count_if("is_dead_end"), F.count("*")]
    graphs = stored.groupBy("graph").agg(*counts).collect()
    sizes = {graph: size for graph, size, _, _ in graphs}
    stranded = {graph: dead_ends / size for graph, size, dead_ends, _ in graphs}
    ranks = stored.filter("is_own").withColumn("rank", 1 / _lookup_by_graph(sizes))

    # Laid out by target, the links need no shuffle to sum the ranks that are broadcast to them.
    tasks = sum(count for *_, count in graphs) // EDGES_PER_TASK + 1
    links = stored.repartition(tasks, "graph", "dst").persist()
    try:
        for _ in range(max_iterations):
            if not stranded:
                break
            spread = {
                g: (1 - damping + damping * rank) / sizes[g]
                for g, rank in stranded.items()
            }
            sources = broadcast_if_small(
                ranks.select("graph", "src", "rank"), sum(sizes.values())
            )
            ranks, progress = _checkpoint_with_metrics(
                _next_ranks(links, sources, spread, damping), [*stranded]
            )
            stranded = {
                graph: dead_end_rank
                for graph, (change, dead_end_rank) in progress.items()
                if change >= sizes[graph] * tolerance
            }
    finally:
        links.unpersist()
    return ranks.select(
        "graph", F.col("src").alias("locationid"), F.col("rank").alias("pagerank")
    )


def _lookup_by_graph(values: Mapping[str, float]) -> Column:
    """The value of each row's graph, null for a graph that has none."""
    table = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.try_element_at(table.cast("map<string, double>"), "graph")


def _next_ranks(
    links: DataFrame, ranks: DataFrame, spread: Mapping[str, float], damping: float
) -> DataFrame:
    """One iteration. A graph without a ``spread`` is finished and keeps its ranks."""
    return (
        links.join(ranks, ["graph", "src"])
        .groupBy("graph", F.col("dst").alias("src"))
        .agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow"),
            F.max(F.when(F.col("is_own"), F.col("rank"))).alias("previous"),
            F.bool_or("is_dead_end").alias("is_dead_end"),
        )
        .withColumn(
            "rank",
            F.coalesce(
                _lookup_by_graph(spread) + damping * F.col("inflow"), "previous"
            ),
        )
    )


def _checkpoint_with_metrics(
    ranks: DataFrame, graphs: Sequence[str]
) -> tuple[DataFrame, dict[str, tuple]]:
    """Checkpoint the ranks, and in the same pass sum each graph's change and dead-end rank."""
    rank, observation = F.col("rank"), Observation()
    measures = {
        "change": F.abs(rank - F.col("previous")),
        "stranded": F.when(F.col("is_dead_end"), rank),
    }
    sums = [
        sum_or_zero(F.when(F.col("graph") == graph, measure)).alias(
            f"{name} in {graph}"
        )
        for graph in graphs
        for name, measure in measures.items()
    ]
    ranks = materialize(ranks.observe(observation, *sums))
    totals = observation.get
    return ranks, {
        g: (totals[f"change in {g}"], totals[f"stranded in {g}"]) for g in graphs
    }


def _build_transitions(network: Network) -> DataFrame:
    """Each edge's ``share`` of its source's trips, plus a weightless own link per vertex.

    The own link carries a vertex and its last rank through the join even if nothing points to it.
    """
    source = ["graph", "src"]
    outgoing = network.edges.groupBy(*source).agg(F.sum("trip_count").alias("outgoing"))
    moves = network.edges.join(outgoing, source).select(
        *source,
        "dst",
        (F.col("trip_count") / F.col("outgoing")).alias("share"),
        F.lit(False).alias("is_own"),
        F.lit(False).alias("is_dead_end"),
    )
    own_links = (
        network.vertices.toDF(*source)
        .join(outgoing, source, "left")
        .select(*source, "src", F.lit(0.0), F.lit(True), F.col("outgoing").isNull())
    )
    return moves.union(own_links)
