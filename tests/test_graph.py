"""Tests for the graph operators, using graphs with known results."""

from __future__ import annotations

import pytest

from curbside.operators import graph
from tests.comparison import assert_same_rows, to_sorted_rows


def make_edges(spark, routes: list[tuple]):
    trips = spark.createDataFrame(routes, "pulocationid bigint, dolocationid bigint")
    return graph.count_routes(trips)


def make_zones(spark, *zone_ids: int):
    return spark.createDataFrame(
        [(zone_id,) for zone_id in zone_ids], "locationid bigint"
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [(n, n + 1) if n % 3 else (n + 1, n) for n in range(1, 600)]
    components = graph.connected_components(
        make_edges(spark, [*chain, (0, 0), (700, None)])
    )
    expected = [(0, 0, 1, False), *((n, 1, 600, True) for n in range(1, 601))]
    assert to_sorted_rows(components.drop("graph")) == expected


def test_largest_component_tie_is_broken_by_lowest_zone_id(spark):
    components = graph.connected_components(
        make_edges(spark, [(9, -1), (2, 3), (3, 2), (2, 3)])
    )
    assert to_sorted_rows(components.filter("is_largest").select("locationid")) == [
        (-1,),
        (9,),
    ]


def test_core_is_selected_before_dropping_zones_without_geometry(spark):
    edges = make_edges(spark, [(1, 2), (3, 2), (2, 2), (3, 50), (50, 4), (8, 9)])
    core = graph.network_core(edges, make_zones(spark, 1, 2, 2, 3, 4, 8, 9))
    assert to_sorted_rows(graph.degrees(core).drop("graph")) == [
        (1, 1),
        (2, 4),
        (3, 1),
        (4, 0),
    ]
    ranks = dict(to_sorted_rows(graph.pagerank(core, max_iterations=3).drop("graph")))
    assert sum(ranks.values()) == pytest.approx(1) and ranks[4] == pytest.approx(
        ranks[1]
    )


def test_pagerank_redistributes_dangling_node_rank(spark):
    core = graph.network_core(make_edges(spark, [(1, 2)]), make_zones(spark, 1, 2))
    first_iteration = graph.pagerank(core, max_iterations=1).drop("graph")
    assert_same_rows(first_iteration, [(1, 0.2875), (2, 0.7125)])
    converged_ranks = dict(to_sorted_rows(graph.pagerank(core).drop("graph")))
    assert converged_ranks == pytest.approx({1: 20 / 57, 2: 37 / 57}, abs=1e-6)
