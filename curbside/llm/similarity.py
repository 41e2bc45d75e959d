"""Near-duplicate clustering using an exact self-join on the Jaccard similarity of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.values import column_named, sum_or_zero
from curbside.llm.metric_join import (
    BLOCK_LOAD,
    MEMBER_COLUMNS,
    NUM_PIVOTS,
    jaccard_distance,
    join_regions,
    similarity_to_radius,
)
from curbside.llm.shingles import find_isolated_documents, assign_regions, shingle_set
from curbside.operators.components import component_roots
from curbside.operators.joins import broadcast_if_small
from curbside.workspace import scratch_tables, store


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle width and minimum Jaccard similarity (``percent``) for linking two documents."""

    shingle_words: int = 5
    percent: int = 80
    # Half the number of shingles joined per task. Does not affect the result.
    block_load: int = BLOCK_LOAD

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.block_load > 0
        ):
            raise ValueError(f"{self} is out of range")


def similarity_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    directly linked documents. The threshold is inclusive. Within a near-duplicate group, pairwise
    comparisons are skipped for texts within half the radius of its centre. If ``count_links`` is
    false, ``n_links`` is omitted and comparisons are skipped within the full radius.

    Null or blank texts have no shingles or links. Rows with a null id are dropped. Rows with the
    same id count as one document, which belongs to the component of each of their texts and reports
    the maximum counts. Other columns are ignored, and empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    with scratch_tables(docs.sparkSession) as store_result:
        return store_result(_cluster_documents(docs, similarity, count_links))


def _cluster_documents(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    shingles = shingle_set(F.col("text"), similarity.shingle_words).alias("shingles")
    prefiltered = store(
        _prefilter_documents(docs.select("doc_id", shingles), similarity.percent)
    )
    candidate_ids = broadcast_if_small(
        prefiltered.filter(F.col("n_shingles").isNull()).select("doc_id")
    )
    sets = store(
        _fingerprint_sets(
            docs.join(candidate_ids, "doc_id", "semi").select("doc_id", shingles)
        )
    )

    representatives = store(_deduplicate_sets(sets))
    with_representative = sets.join(
        broadcast_if_small(representatives.select("fingerprint", "original")),
        "fingerprint",
    )
    distinct_sets = (
        sets.select("set_id", "shingles")
        .join(broadcast_if_small(representatives.drop("fingerprint")), "set_id")
        .withColumnRenamed("original", "doc_id")
    )
    links = _similarity_join(distinct_sets, similarity, count_links)
    edges = links.select("doc_id", "root").union(
        with_representative.select("doc_id", "original")
    )

    doc_stats = prefiltered.unionByName(
        sets.select("doc_id", "n_shingles")
    ).unionByName(_label_components(edges.toDF("src", "dst")), allowMissingColumns=True)
    aggregations = [
        F.max("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce(F.min("component_id"), "doc_id").alias("component_id"),
    ]
    if count_links:
        doc_degrees = sets.join(
            broadcast_if_small(_compute_degrees(representatives, links)), "fingerprint"
        )
        doc_stats = doc_stats.unionByName(
            doc_degrees.select("doc_id", "n_links"), allowMissingColumns=True
        )
        aggregations.append(F.coalesce(F.max("n_links"), F.lit(0)).alias("n_links"))
    return doc_stats.groupBy("doc_id").agg(*aggregations)


def _prefilter_documents(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return every id, with ``n_shingles`` null unless it has a single, provably isolated text."""
    combined = sets.select("doc_id").unionByName(
        find_isolated_documents(sets, threshold_pct), allowMissingColumns=True
    )
    is_unique_id = F.count_if(F.col("n_shingles").isNull()) == 1
    return combined.groupBy("doc_id").agg(
        F.when(is_unique_id, F.max("n_shingles")).alias("n_shingles")
    )


def _fingerprint_sets(sets: DataFrame) -> DataFrame:
    """Add each set's size, a unique id and a 128-bit content fingerprint."""
    hash_parts = [
        F.xxhash64(F.lit(name), "shingles").alias(name) for name in ("high", "low")
    ]
    return sets.withColumns(
        {
            "n_shingles": F.size("shingles"),
            "fingerprint": F.struct(*hash_parts),
            "set_id": F.monotonically_increasing_id(),
        }
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets by fingerprint so the join processes each only once."""
    return (
        sets.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("doc_id").alias("original"),
            F.count_distinct("doc_id").alias("copies"),
        )
    )


def _similarity_join(
    distinct_sets: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Return connectivity-preserving ``(doc_id, root)`` edges with optional partial link counts."""
    assignments = store(assign_regions(distinct_sets, similarity.percent))
    n_assignments = assignments.agg(sum_or_zero(F.size("regions"))).first()[0]
    members = (
        distinct_sets.join(broadcast_if_small(assignments, n_assignments), "set_id")
        .select("*", F.posexplode("regions").alias("place", "region"))
        .withColumn("earlier", F.slice("regions", 1, "place"))
    )
    if count_links:
        return _count_region_links(
            members,
            _find_region_centres(distinct_sets, assignments, NUM_PIVOTS + 1),
            similarity,
        )
    return _connections(
        members, _find_region_centres(distinct_sets, assignments, 2), similarity
    )


def _find_region_centres(
    distinct_sets: DataFrame, assignments: DataFrame, min_members: int
) -> DataFrame:
    """Group each region's members by first region (``origin``); pick the largest group's centre."""
    largest_group = F.max_by(F.struct("origin", "set_id"), "members")
    centre_ids = (
        assignments.withColumn("origin", F.get("regions", 0))
        .withColumn("region", F.explode("regions"))
        .groupBy("region", "origin")
        .agg(
            F.max_by("set_id", "centrality").alias("set_id"),
            F.count("*").alias("members"),
        )
        .groupBy("region")
        .agg(largest_group.alias("party"), F.sum("members").alias("members"))
        .filter(F.col("members") >= min_members)
        .select("region", "party.*")
    )
    return distinct_sets.join(broadcast_if_small(store(centre_ids)), "set_id").select(
        "region",
        "origin",
        F.col("doc_id").alias("root"),
        F.col("shingles").alias("centre"),
    )


def _connections(
    members: DataFrame, centres: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build edges, skipping comparisons between members already connected through their centre."""
    is_outside_radius = jaccard_distance(
        F.col("shingles"), F.col("centre")
    ) > similarity_to_radius(similarity.percent)
    members = store(
        members.join(centres, "region").select(
            "region", "root", is_outside_radius.alias("is_home"), *MEMBER_COLUMNS
        )
    )
    remaining_links = store(
        join_regions(members, similarity.percent, similarity.block_load)
    )
    return (
        members.filter(~F.col("is_home"))
        .select("doc_id", "root")
        .union(remaining_links.drop("n_links"))
    )


def _count_region_links(
    members: DataFrame, centres: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Count each link once, skipping comparisons whose result is already known.

    By the triangle inequality, members within half the radius of the centre form a clique, so its
    size gives their link counts. Pairs covered by their origin region are counted there.
    """
    distance = jaccard_distance(F.col("shingles"), F.col("centre"))
    needs_comparison = (
        F.when(~F.get("regions", 0).eqNullSafe(F.col("origin")), True)
        .when(F.col("origin") != F.col("region"), False)
        .otherwise(distance > similarity_to_radius(similarity.percent) / 2)
    )
    with_centres = members.join(store(centres), "region", "left")
    members = store(
        with_centres.select(
            "region", "root", needs_comparison.alias("is_home"), *MEMBER_COLUMNS
        )
    )
    core_members = members.filter(~F.col("is_home") & (F.size("earlier") == 0))
    core_sizes = store(
        core_members.groupBy("region").agg(F.sum("copies").alias("core_size"))
    )
    core_links = core_members.join(broadcast_if_small(core_sizes), "region").select(
        "doc_id", "root", (F.col("core_size") - F.col("copies")).alias("n_links")
    )
    remaining_links = join_regions(members, similarity.percent, similarity.block_load)
    return store(core_links.union(remaining_links))


def _label_components(edges: DataFrame) -> DataFrame:
    members = component_roots(edges.filter(F.col("src") != F.col("dst")))
    component_ids = store(
        members.groupBy("root").agg(F.min("vertex").alias("component_id"))
    )
    labelled = members.join(broadcast_if_small(component_ids), "root")
    return labelled.select(F.col("vertex").alias("doc_id"), "component_id")


def _compute_degrees(representatives: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the document degree per fingerprint: exact duplicates plus links to other sets."""
    link_counts = links.groupBy(F.col("doc_id").alias("original")).agg(
        sum_or_zero("n_links").alias("to_others")
    )
    n_links = F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))
    degrees = representatives.join(link_counts, "original", "left")
    return store(degrees.select("fingerprint", n_links.alias("n_links")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, leaving its row unchanged.

    Rows with a null id or no words are kept. Rows with the same id are deduplicated to one.
    """
    clusters = similarity_classes(docs, similarity, count_links=False)
    is_near_duplicate = F.col("doc_id") != F.col("component_id")
    duplicate_ids = (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
    )
    flagged_ids = store(
        clusters.select("doc_id", is_near_duplicate.alias("goes"))
        .filter("goes")
        .union(duplicate_ids.select("doc_id", F.lit(False)))
        .groupBy("doc_id")
        .agg(F.bool_or("goes").alias("goes"))
    )
    deduplicated = docs.join(broadcast_if_small(flagged_ids), "doc_id", "anti")
    ids_to_deduplicate = flagged_ids.filter(~F.col("goes"))
    if not ids_to_deduplicate.isEmpty():
        duplicate_rows = docs.join(
            broadcast_if_small(ids_to_deduplicate), "doc_id", "semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*map(column_named, docs.columns))
