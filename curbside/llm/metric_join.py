"""Exact Jaccard similarity join using recursive Voronoi partitioning.

Each region holds home members (assigned to it) and guests (replicated from other regions), and is
responsible for the matching pairs with at least one home member. A region is split by assigning
each home member to the cell of its nearest pivot. By the triangle inequality, a member can have a
match in another cell only if that cell's pivot is at most twice the radius further away than its
own, so it is replicated only to those cells (Jacox and Samet, 2008). Replication goes only from
higher-indexed to lower-indexed cells, so each pair is compared once.

Spark splits regions that are too large for one task; tasks then apply the same algorithm locally.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.values import sum_or_zero
from curbside.llm.expressions import bind
from curbside.operators.joins import broadcast_if_small
from curbside.workspace import store

MEMBER_COLUMNS = ("doc_id", "copies", "earlier", "shingles")
NUM_PIVOTS = 8
# Fixed overhead added to each member's shingle count, so a load limit also bounds the row count.
MEMBER_LOAD = 200
BLOCK_LOAD = 400_000
# A cell retaining more of its parent's load is narrower than the replication windows,
# so no choice of pivots will split it further.
MAX_RETAINED_FRACTION = 0.75
# Widens the replication windows to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9


def jaccard_distance(left: Column, right: Column) -> Column:
    """Return the Jaccard distance between two sets, at least one of which must be non-empty."""
    total_size = F.size(left) + F.size(right)
    return bind(
        F.size(F.array_intersect(left, right)),
        lambda overlap: (total_size - 2 * overlap) / (total_size - overlap),
    )


def similarity_to_radius(similarity_pct: int) -> float:
    """Convert a similarity percentage to a distance that rounds the same way as computed ones."""
    return (100 - similarity_pct) / 100


def join_regions(
    members: DataFrame, similarity_pct: int, block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Run a similarity self-join within each region.

    ``members`` must be materialized and have ``region``, ``is_home`` and ``MEMBER_COLUMNS``. Pairs
    that share an ``earlier`` region are skipped, as that region handles them. Instead of listing
    pairs, each task emits one row per matched member: its ``doc_id``, a ``root`` in the same
    connected component, and ``n_links``, the sum of its matches' ``copies``.
    """
    members = members.withColumn("parent_load", F.lit(float("inf")))
    tile_dfs = []
    load = F.col("home_load") + F.col("guest_load")
    # Guest load alone never triggers a split: with one home block, each guest goes to one tile.
    should_split = (F.col("home_load") > block_load) & (
        load <= MAX_RETAINED_FRACTION * F.col("parent_load")
    )
    while True:
        regions = store(_compute_region_loads(members))
        members = members.select("region", "is_home", *MEMBER_COLUMNS)
        leaf_members = members.join(
            broadcast_if_small(regions.filter(~should_split)), "region"
        )
        tile_dfs.append(_assign_tiles(leaf_members, block_load))
        large_regions = regions.filter(should_split).select(
            "region", load.alias("parent_load")
        )
        if large_regions.isEmpty():
            break
        members = store(
            _split_regions(
                members.join(broadcast_if_small(large_regions), "region"),
                similarity_pct,
            )
        )

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _join_tile(tile, similarity_pct, links_homes=key[1] == key[2])

    tiles = reduce(DataFrame.unionByName, tile_dfs).groupBy(
        "region", "home_block", "guest_block"
    )
    return tiles.applyInArrow(join_tile, "doc_id long, root long, n_links long")


def _compute_region_loads(members: DataFrame) -> DataFrame:
    """Compute the home load, guest load and row count of each region with a candidate pair."""
    load = F.size("shingles") + MEMBER_LOAD
    return (
        members.groupBy("region", "parent_load")
        .agg(
            sum_or_zero(F.when(F.col("is_home"), load)).alias("home_load"),
            sum_or_zero(F.when(~F.col("is_home"), load)).alias("guest_load"),
            F.count("*").alias("members"),
        )
        .filter((F.col("home_load") > 0) & (F.col("members") > 1))
    )


def _split_regions(members: DataFrame, similarity_pct: int) -> DataFrame:
    """Partition each region into Voronoi cells, replicating members near cell boundaries."""
    sample_hash = F.xxhash64("region", "doc_id")
    pivots = store(
        members.filter("is_home")
        .groupBy("region", F.pmod(sample_hash, NUM_PIVOTS))
        .agg(F.min_by("shingles", sample_hash).alias("pivot"))
        .groupBy("region")
        .agg(F.collect_list("pivot").alias("pivots"))
    )

    def assign_cells(distances: Column) -> Column:
        min_distance = F.array_min(distances)
        is_home = F.col("is_home")
        nearest_cell = F.array_position(distances, min_distance) - 1

        def assign_cell(distance: Column, cell: Column) -> Column:
            in_window = (
                distance
                <= min_distance
                + 2 * similarity_to_radius(similarity_pct)
                + ROUNDING_TOLERANCE
            )
            region = F.xxhash64("region", cell)
            is_home_cell = is_home & (cell == nearest_cell)
            return F.when(
                in_window & (~is_home | (cell <= nearest_cell)),
                F.struct(region.alias("region"), is_home_cell.alias("is_home")),
            )

        return F.array_compact(F.transform(distances, assign_cell))

    distances = F.transform(
        "pivots", lambda pivot: jaccard_distance(F.col("shingles"), pivot)
    )
    return members.join(pivots, "region").select(
        F.inline(bind(distances, assign_cells)), "parent_load", *MEMBER_COLUMNS
    )


def _assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate members to their tiles. A tile pairs a home block with itself or a later block.

    Most regions fit in one block; large clusters of near-duplicates need more.
    """
    is_home = F.col("is_home")
    doc_hash = F.xxhash64("doc_id")
    n_home_blocks, n_guest_blocks = (
        F.ceil(F.col(name) / block_load) for name in ("home_load", "guest_load")
    )
    block = F.when(is_home, F.pmod(doc_hash, n_home_blocks)).otherwise(
        n_home_blocks + F.pmod(doc_hash, n_guest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_home, n_home_blocks + n_guest_blocks).otherwise(n_home_blocks) - 1,
    )
    return members.select(
        "*", block.alias("block"), F.explode(paired_blocks).alias("other")
    ).select(
        "region",
        F.least("block", "other").alias("home_block"),
        F.greatest("block", "other").alias("guest_block"),
        (F.col("block") <= F.col("other")).alias("is_home"),
        *MEMBER_COLUMNS,
    )


def _join_tile(tile: pa.Table, similarity_pct: int, links_homes: bool) -> pa.Table:
    ids, copies, is_home = (
        tile[name].to_pylist() for name in ("doc_id", "copies", "is_home")
    )
    earlier_regions = [frozenset(regions) for regions in tile["earlier"].to_pylist()]
    parent, n_links = list(range(len(ids))), Counter()

    def find_root(member: int) -> int:
        while parent[member] != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member

    distance_fn = _make_distance_fn(tile["shingles"].combine_chunks())
    for a, b in find_pairs_within_radius(
        is_home, distance_fn, similarity_to_radius(similarity_pct)
    ):
        if (links_homes or is_home[a] != is_home[b]) and earlier_regions[a].isdisjoint(
            earlier_regions[b]
        ):
            n_links[a] += copies[b]
            n_links[b] += copies[a]
            parent[find_root(a)] = find_root(b)
    columns = {
        "doc_id": [ids[member] for member in n_links],
        "root": [ids[find_root(member)] for member in n_links],
        "n_links": list(n_links.values()),
    }
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _make_distance_fn(shingle_sets: pa.ListArray) -> Callable[[int, int], float]:
    """Build a Jaccard distance function over row indices, using bitmasks of shared shingles."""
    codes = shingle_sets.values.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    code_to_bit = np.where(is_shared, np.cumsum(is_shared), 0)
    sizes, masks, n_bits = [], [], is_shared.sum() + 1
    for start, end in pairwise(shingle_sets.offsets.to_pylist()):
        bits = np.zeros(n_bits, bool)
        bits[code_to_bit[codes[start:end]]] = True
        masks.append(int.from_bytes(np.packbits(bits[1:]).tobytes()))
        sizes.append(end - start)

    def distance(a: int, b: int) -> float:
        overlap = (masks[a] & masks[b]).bit_count()
        union_size = sizes[a] + sizes[b] - overlap
        return (union_size - overlap) / union_size

    return distance


def find_pairs_within_radius(
    is_home: list[bool], distance_fn: Callable[[int, int], float], radius: float
) -> Iterator[tuple[int, int]]:
    """Yield each pair within ``radius`` that includes a home member, exactly once.

    Works with any metric. All of a pivot's matches are found while computing the distances to it,
    so pivots are excluded from the child cells, which guarantees termination.
    """
    regions = [([], [])]
    for member, is_home_member in enumerate(is_home):
        regions[0][not is_home_member].append(member)
    while regions:
        home_members, guest_members = regions.pop()
        pivots, home_members = home_members[:NUM_PIVOTS], home_members[NUM_PIVOTS:]
        yield from (
            pair for pair in combinations(pivots, 2) if distance_fn(*pair) <= radius
        )
        cells = [([], []) for _ in pivots]
        for i, member in enumerate(home_members + guest_members if pivots else ()):
            distances = [distance_fn(member, pivot) for pivot in pivots]
            min_distance = min(distances)
            home_cell = (
                distances.index(min_distance) if i < len(home_members) else len(pivots)
            )
            for cell, distance in enumerate(distances):
                if distance <= radius:
                    yield member, pivots[cell]
                if (
                    cell <= home_cell
                    and distance <= min_distance + 2 * radius + ROUNDING_TOLERANCE
                ):
                    cells[cell][cell != home_cell].append(member)
        regions += [cell for cell in cells if cell[0]]
