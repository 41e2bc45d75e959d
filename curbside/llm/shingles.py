"""Shingling, prefix filtering and blocking for the Jaccard similarity join.

Nearly all document pairs in a corpus are at Jaccard distance 1, so pivots sampled from the whole
corpus prune nothing. These steps group candidates into regions without missing any similar pair.
Thresholds are integer percentages, so all comparisons are between integers.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.batches import (
    hash_strings,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    split_words,
    window_hashes,
)
from curbside.operators.joins import broadcast_if_small
from curbside.workspace import store

# Extra prefix length, as a percentage of the minimum overlap. Higher values prune more sets.
PREFILTER_PERCENT = 15
# Hashes are truncated to this many bits to reduce shuffle size. Collisions only add candidates.
HASH_PREFIX_BITS = 48


def shingle_set(text: Column, width: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles.

    Only A-Z is lowercased. A shorter text yields one shingle; null or blank text yields none.
    """
    return map_texts(text, partial(_shingle_sets, width=width), "array<long>")


def _shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            doc_hashes = shingle_hashes[start : end - width + 1]
        else:
            doc_hashes = window_hashes(word_hashes[start:end], max(end - start, 1))
        ordered = np.sort(doc_hashes.view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return to_list_array(
        np.concatenate(sets),
        sizes_to_offsets(np.array([len(doc_hashes) for doc_hashes in sets])),
    )


def _percent_of(size: Column, percent: int) -> Column:
    return F.ceil(size.cast("long") * percent / 100).cast("int")


def _hash_prefix(shingle_col: str) -> Column:
    return F.shiftrightunsigned(shingle_col, 64 - HASH_PREFIX_BITS)


def find_isolated_documents(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(doc_id, n_shingles)`` for ``sets(doc_id, shingles)`` pruned by the prefix filter.

    A match can miss at most ``100 - threshold_pct`` percent of a set, so their prefixes (lowest
    hashes) must overlap. A set is isolated if too few of its prefix hashes occur in other prefixes.
    """
    size = F.col("n_shingles")
    min_overlap = _percent_of(size, threshold_pct)
    prefix_length = size - min_overlap + _percent_of(min_overlap, PREFILTER_PERCENT)
    # The smallest possible match has `min_overlap` shingles, which gives the lower bound.
    min_prefix_overlap = _percent_of(
        _percent_of(min_overlap, threshold_pct), PREFILTER_PERCENT
    )
    return (
        sets.withColumn("n_shingles", F.size("shingles"))
        .withColumn("shingle", F.explode(F.slice("shingles", 1, prefix_length)))
        .withColumn("shingle", _hash_prefix("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(F.col("count") > prefix_length - min_prefix_overlap)
        .drop("count")
    )


def assign_regions(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign regions (blocking keys) to ``sets(set_id, shingles)`` so any similar pair shares one.

    A shingle's region is the smallest ``set_id`` that contains it. With shingles ordered rarest
    first, the suffix starting at a similar pair's first shared shingle covers at least
    ``threshold_pct`` percent of each set, so a set is assigned the region of every shingle with
    such a suffix. Boilerplate sorts last and only groups sets that contain little else. A
    positional filter then drops assignments whose suffix is too short to match even the region's
    smallest member, which removes outliers from large near-duplicate groups.

    Each row has the ``set_id``, its sorted ``regions`` and its ``centrality``, which increases with
    its cosine similarity to the mean of all sets. Sets with no region are omitted.
    """
    postings = sets.select(
        "set_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    ).withColumn("shingle", _hash_prefix("shingle"))
    shared_shingles = store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("region"))
        .filter(F.col("holders") > 1)
    )
    set_window = Window.partitionBy("set_id")
    frequency_window = set_window.orderBy(F.desc("holders"), F.desc("region"))
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centrality = F.sum(F.col("holders") * F.col("count")).over(full_window) / F.sqrt(
        "size"
    )
    assignments = store(
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "size", "holders", "region")
        .count()
        .withColumns(
            {
                "from_here": F.sum("count").over(frequency_window),
                "centrality": centrality,
            }
        )
        .filter(F.col("from_here") >= _percent_of(F.col("size"), threshold_pct))
    )
    min_sizes = store(
        assignments.groupBy("region").agg(F.min("size").alias("smallest"))
    )
    combined_size = F.col("size").cast("long") + F.col("smallest")
    return (
        assignments.join(broadcast_if_small(min_sizes), "region")
        .filter(
            (100 + threshold_pct) * F.col("from_here") >= threshold_pct * combined_size
        )
        .groupBy("set_id", "centrality")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
    )
