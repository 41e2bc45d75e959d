"""Connected components of an arbitrary graph, using only joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.workspace import scratch_tables, store

# Passes that reuse the same vertex ordering (hash seed). Two collapse a star graph of any size.
PASSES_PER_ORDER = 3


def component_roots(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``vertex`` of ``edges(src, dst)`` with a ``root`` that identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the
    vertex with the smallest hash among itself and its neighbours. This shrinks the graph by a
    constant factor, so even a long chain takes O(log n) passes. ``group_cols`` identifies
    independent graphs. ``edges`` is read twice.
    """
    edges = edges.select(*group_cols, "src", "dst")
    mappings = []
    with scratch_tables(edges.sparkSession) as store_result:
        while not mappings or not edges.isEmpty():
            mappings.append(
                store(
                    _min_hash_neighbours(
                        edges, group_cols, len(mappings) // PASSES_PER_ORDER
                    )
                )
            )
            edges = store(_contract_edges(edges, mappings[-1], group_cols))
        roots = mappings.pop()
        for mapping in reversed(mappings):
            later_roots = roots.toDF(*group_cols, "root", "later_root")
            roots = mapping.join(later_roots, [*group_cols, "root"], "left").select(
                *group_cols, "vertex", F.coalesce("later_root", "root").alias("root")
            )
        return store_result(roots)


def _min_hash_neighbours(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Map each vertex to the ``root`` with the smallest hash among itself and its neighbours."""

    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    min_hash_endpoint = F.when(
        hash_vertex("src") < hash_vertex("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    return (
        edges.withColumn("candidate", min_hash_endpoint)
        .withColumn("vertex", F.explode(F.array("src", "dst")))
        .groupBy(*group_cols, "vertex")
        .agg(F.min_by("candidate", hash_vertex("candidate")).alias("root"))
    )


def _contract_edges(
    edges: DataFrame, roots: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace each vertex with its root, then drop self-loops and duplicate edges."""
    return (
        edges.join(roots.toDF(*group_cols, "src", "a"), [*group_cols, "src"])
        .join(roots.toDF(*group_cols, "dst", "b"), [*group_cols, "dst"])
        .filter(F.col("a") != F.col("b"))
        .select(
            *group_cols,
            F.least("a", "b").alias("src"),
            F.greatest("a", "b").alias("dst"),
        )
        .distinct()
    )
