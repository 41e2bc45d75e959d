"""Similarity join tests against a brute-force reference, using synthetic near-duplicates."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from curbside.llm.metric_join import find_pairs_within_radius, join_regions
from curbside.llm.similarity import (
    SimilaritySettings,
    drop_near_duplicates,
    similarity_classes,
)
from curbside.workspace import run_concurrently
from tests.llm.made_up import documents, words


def brute_force_clusters(
    texts: list[list[str]], settings: SimilaritySettings
) -> list[tuple]:
    width = settings.shingle_words
    shingles = [
        {tuple(t[i : i + width]) for i in range(max(len(t) - width + 1, 1))}
        for t in texts
    ]
    component_ids, n_links = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= settings.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            if min_id != max_id:
                component_ids = [
                    min_id if label == max_id else label for label in component_ids
                ]
    return list(zip(range(len(shingles)), map(len, shingles), component_ids, n_links))


def make_corpus() -> list[list[str]]:
    """Build a corpus of exact duplicates, a dense cluster, a long similarity chain,
    shared passages, pairs at the threshold and singletons.
    """
    rng = random.Random(12)
    base = words(rng, 120)
    chain_words = words(rng, 900)
    passage = words(rng, 60)
    texts = [base] * 150 + [words(rng, rng.randint(1, 90)) for _ in range(60)]
    for _ in range(160):
        variant = base[: rng.choice([120, 120, 110, 100])]
        for _ in range(rng.randint(1, 4)):
            variant[rng.randrange(len(variant))] = rng.choice(base[:3])
        texts.append(variant)
    texts += [chain_words[start : start + 70] for start in rng.sample(range(830), 300)]
    texts += [passage + words(rng, rng.randint(1, 60)) for _ in range(60)]
    for size in range(5, 60, 3):
        full_text = words(rng, size + 4)
        texts += [full_text, full_text[: math.ceil(0.8 * size) + 4 - size % 2]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(block_load=1500), SimilaritySettings(2, 55)],
    ids=["split", "whole"],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    texts = make_corpus()
    docs = documents(spark, [" ".join(text) for text in texts])
    with_counts, without_counts = run_concurrently(
        spark,
        lambda count_links: sorted(
            similarity_classes(docs, similarity, count_links).collect()
        ),
        [1, 0],
    )
    expected = brute_force_clusters(texts, similarity)
    assert with_counts == expected
    assert without_counts == [row[:3] for row in expected]


def test_dense_cluster_core_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    rng, home_counts = random.Random(22), []
    base = words(rng, 184)
    # Appending up to 20 words stays within half the radius of the base text; 20 is the exact limit.
    core = [base + words(rng, i % 21) for i in range(300)]
    periphery = [
        base[: 184 - n_replaced] + words(rng, n_replaced)
        for n_replaced in range(10, 40)
    ]
    texts = rng.sample(core + periphery, len(core + periphery))

    def spy_join_regions(members, *args):
        home_counts.append(
            members.filter("is_home").select("doc_id").distinct().count()
        )
        return join_regions(members, *args)

    monkeypatch.setattr("curbside.llm.similarity.join_regions", spy_join_regions)
    clusters = similarity_classes(documents(spark, [" ".join(text) for text in texts]))
    assert sorted(clusters.collect()) == brute_force_clusters(
        texts, SimilaritySettings()
    )
    assert 0 < sum(home_counts) <= len(periphery)


def test_pivot_search_finds_each_close_pair_once_and_prunes_most_comparisons():
    rng, distance_calls = random.Random(13), []
    points = [(rng.random(), rng.random()) for _ in range(900)]
    is_home = [rng.random() < 0.6 for _ in points]

    def distance(a: int, b: int) -> float:
        distance_calls.append((a, b))
        return math.dist(points[a], points[b])

    actual = sorted(
        tuple(sorted(pair))
        for pair in find_pairs_within_radius(is_home, distance, 0.02)
    )
    pairs = [(a, b) for a, b in combinations(range(900), 2) if is_home[a] or is_home[b]]
    assert actual == [
        (a, b) for a, b in pairs if math.dist(points[a], points[b]) <= 0.02
    ]
    assert len(distance_calls) < 0.15 * len(pairs)


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    long_text = " ".join(words(random.Random(14), 100_000))
    rows = [
        (-5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "a b"),
    ]
    rows += [
        (7, "one of a kind"),
        (7, long_text),
        (8, long_text + " end"),
        (9, "own"),
        (9, "own"),
    ]
    passthrough_cols = dict.fromkeys(
        ["shingles", "count", "goes", "component_id", "region"], F.lit("mine")
    )
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = docs.withColumns(passthrough_cols).select(
        *passthrough_cols, "text", "doc_id"
    )
    operators = (similarity_classes, drop_near_duplicates)
    jobs = [(operator, df) for df in (docs, docs.limit(0)) for operator in operators]
    clusters, deduplicated, *empty_results = run_concurrently(
        spark, lambda job: job[0](job[1]).collect(), jobs
    )
    assert sorted(clusters) == [
        *[(-5, 1, -5, 1), (3, 1, -5, 1), (4, 0, 4, 0), (5, 0, 5, 0), (6, 0, 6, 0)],
        *[(7, 99_996, 7, 1), (8, 99_997, 7, 1), (9, 1, 9, 0)],
    ]
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        -5,
        4,
        5,
        6,
        7,
        9,
        None,
    ]
    assert all(
        list(row.asDict()) == docs.columns and row[:5] == ("mine",) * 5
        for row in deduplicated
    )
    assert empty_results == [[], []]
