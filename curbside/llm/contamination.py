"""Detect benchmark contamination in documents, allowing for word-level edits.

Benchmark items are bucketed by word count. For each bucket, sliding windows of that width are
embedded and hashed to keys in the same way as the items (see ``edit_embedding``). A window that
shares a key with an item is a candidate, and is verified by exact edit distance to the full item.
Documents are searched within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbside.functions.values import sum_or_zero
from curbside.llm.batches import (
    hash_strings,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    split_words,
    window_hashes,
)
from curbside.llm.edit_embedding import find_best_substring_match, embeddings_for_recall
from curbside.llm.frames import unique_column_name
from curbside.workspace import store

MATCHES_SCHEMA = "array<struct<item_id long, edits int, end_word int>>"
# Growth factor between window widths. Each item uses the largest width not exceeding its length.
WIDTH_STEP = 1.25
# Sizing of each bucket's n-gram filter: slots per n-gram, and a cap on the bits in a slot index.
SLOTS_PER_GRAM, MAX_SLOT_BITS = 512, 22
NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
# Scripts written without spaces, where each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]")


@dataclass(frozen=True)
class SearchSettings:
    """Match thresholds, target recall and block size for the contamination search."""

    # Maximum word insertions, deletions and substitutions as a fraction of item length; at most 0.25.
    max_edit_share: float = 0.2
    # Target recall at the maximum edit distance. It is higher for closer matches and 1 for exact ones.
    recall: float = 0.98
    # Shorter items, such as "Yes", are skipped because they also occur in clean text; at least 5.
    min_item_words: int = 5
    # Larger benchmarks are split into blocks of about this size, with one document scan per block.
    block_chars: int = 4_000_000

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 0.25
            and self.recall < 1
            and self.min_item_words >= 5
        ):
            raise ValueError(f"{self} is out of range")


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    max_edits: int


class _SizeBucket:
    """Inverted index from locality-sensitive keys to benchmark items of similar length."""

    def __init__(
        self, width: int, items: Sequence[_BenchmarkItem], settings: SearchSettings
    ):
        self.items = items
        max_edits = math.ceil(width * settings.max_edit_share)
        self.embeddings = embeddings_for_recall(width, max_edits, settings.recall)
        words = np.concatenate([item.words for item in items])
        starts = sizes_to_offsets(np.array([len(item.words) for item in items]))[:-1]
        keys = np.hstack(
            [keys for _, keys in self.embeddings.keys(words, starts)]
        ).ravel()
        unique_keys, counts = np.unique(keys, return_counts=True)
        self.keys = pd.Index(unique_keys)
        self.postings_at = sizes_to_offsets(counts).astype(np.int32)
        self.postings = (np.argsort(keys) % len(items)).astype(np.int32)

        # Each edit changes at most n word n-grams (the q-gram lemma).
        min_shared_ngrams = {
            n: min(len(item.words) - n + 1 - n * item.max_edits for item in items)
            for n in (2, 3)
        }
        self.gram_words = 3 if min_shared_ngrams[3] > 1 else 2
        self.min_grams = min_shared_ngrams[self.gram_words]
        self.longest_match = max(len(item.words) + item.max_edits for item in items)
        self.slot_bits = min((SLOTS_PER_GRAM * len(words)).bit_length(), MAX_SLOT_BITS)
        self.is_known = np.zeros(1 << self.slot_bits, bool)
        self.is_known[self._slots(window_hashes(words, self.gram_words))] = True

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> np.uint64(64 - self.slot_bits)).view(np.int64)

    def possible_starts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the window starts to embed, pruning those with too few known n-grams to match."""
        is_known = self.is_known[self._slots(ngrams)]
        cumulative_hits = sizes_to_offsets(np.pad(is_known, (0, self.longest_match)))
        window_hits = (
            cumulative_hits[self.longest_match :]
            - cumulative_hits[: -self.longest_match]
        )
        return np.flatnonzero(window_hits >= self.min_grams)

    def candidates(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, _BenchmarkItem]]:
        """Yield ``(start, item)`` for each window and item that share a key, ordered by start."""
        for batch_slice, keys in self.embeddings.keys(words, starts):
            key_indices = self.keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(key_indices >= 0)
            posting_starts = self.postings_at[key_indices[hits]]
            posting_ends = self.postings_at[key_indices[hits] + 1]
            counts = posting_ends - posting_starts
            posting_indices = np.arange(counts.sum()) + np.repeat(
                posting_starts - sizes_to_offsets(counts)[:-1], counts
            )
            window_starts = np.repeat(starts[batch_slice][hits % keys.shape[1]], counts)
            for pair in np.unique(
                window_starts * len(self.items) + self.postings[posting_indices]
            ).tolist():
                yield pair // len(self.items), self.items[pair % len(self.items)]


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, rows: Sequence[Row | tuple], settings: SearchSettings):
        words, offsets = tokenize_and_hash(
            pa.array([text for _, text in rows], pa.string())
        )
        items_by_width = defaultdict(list)
        for (item_id, _), start, end in zip(rows, offsets, offsets[1:]):
            if (n_words := int(end - start)) >= settings.min_item_words:
                width = math.ceil(
                    WIDTH_STEP ** math.floor(math.log(n_words, WIDTH_STEP))
                )
                max_edits = int(n_words * settings.max_edit_share + 1e-9)
                items_by_width[width].append(
                    _BenchmarkItem(item_id, words[start:end], max_edits)
                )
        self.classes = [
            _SizeBucket(width, items, settings)
            for width, items in items_by_width.items()
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the closest verified match per benchmark item for each text."""
        words, offsets = tokenize_and_hash(texts)
        ngrams = {
            n: window_hashes(words, n)
            for n in {bucket.gram_words for bucket in self.classes}
        }
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        matches = [[] for _ in range(len(texts))]
        for bucket in self.classes:
            candidates = bucket.candidates(
                words, bucket.possible_starts(ngrams[bucket.gram_words])
            )
            for text_index, item, ranges in _merge_candidate_ranges(
                candidates, text_indices, offsets
            ):
                edits, end = min(
                    _verify_candidate(item, words, *word_range) for word_range in ranges
                )
                if edits <= item.max_edits:
                    matches[text_index].append(
                        (item.item_id, edits, end - offsets[text_index])
                    )
        fields = {"item_id": pa.int64(), "edits": pa.int32(), "end_word": pa.int32()}
        return pa.array(matches, pa.list_(pa.struct(fields)))


def _merge_candidate_ranges(
    candidates: Iterator[tuple[int, _BenchmarkItem]],
    text_indices: np.ndarray,
    offsets: np.ndarray,
) -> list[tuple[int, _BenchmarkItem, list[list[int]]]]:
    """Merge overlapping candidate word ranges per text and item to avoid verifying them twice."""
    merged = {}
    for start, item in candidates:
        text_index = text_indices[start]
        range_start = max(start - len(item.words), offsets[text_index])
        range_end = min(start + 2 * len(item.words), offsets[text_index + 1])
        _, _, ranges = merged.setdefault(
            (text_index, id(item)), (text_index, item, [[range_start, range_end]])
        )
        if range_start <= ranges[-1][1]:
            ranges[-1][1] = range_end
        else:
            ranges.append([range_start, range_end])
    return list(merged.values())


def _verify_candidate(
    item: _BenchmarkItem, words: np.ndarray, range_start: int, range_end: int
) -> tuple[int, int]:
    edits, end = find_best_substring_match(
        item.words.tolist(), words[range_start:range_end].tolist()
    )
    return edits, range_start + end


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of NFKC-normalised, case-folded alphanumeric tokens, and per-text offsets."""
    raw_tokens = split_words(texts)
    joined = "\n".join(raw_tokens.vocabulary.to_numpy(zero_copy_only=False))
    normalised = NON_WORD_PATTERN.sub(
        " ", unicodedata.normalize("NFKC", joined).casefold()
    )
    words = split_words(
        pa.array(
            UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", normalised).split("\n"),
            pa.large_string(),
        )
    )
    hashes_per_text = raw_tokens.expand(
        to_list_array(hash_strings(words.vocabulary)[words.codes], words.offsets)
    )
    return hashes_per_text.values.to_numpy(), hashes_per_text.offsets.to_numpy()


def _iter_benchmark_indexes(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[BenchmarkIndex]:
    """Yield indexes covering all distinct items, collecting one block to the driver at a time."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.dropna(subset="text").distinct()
    total_chars = items.agg(sum_or_zero(F.length("text"))).first()[0]
    n_blocks = max(1, math.ceil(total_chars / settings.block_chars))
    for block in range(n_blocks):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).collect()
        yield BenchmarkIndex(rows, settings)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    output_col: str = "benchmark_matches",
) -> DataFrame:
    """Append the items from ``benchmark(item_id, text)`` found anywhere in each ``text``.

    Each match has the ``item_id``, the number of word ``edits`` and the ``end_word`` of the closest
    occurrence found, with ties going to the earliest. Case, punctuation and whitespace are ignored.
    Matches are sorted, and null or empty text has no matches.

    Benchmark items are deduplicated, and null or too-short items are skipped. Documents are
    searched independently, so duplicate rows are preserved and empty input stays empty.
    """
    for block, index in enumerate(_iter_benchmark_indexes(benchmark, settings)):
        matches = map_texts(F.col("text"), index.search, MATCHES_SCHEMA)
        if block:
            docs = store(docs)
            matches = F.concat(output_col, matches)
        docs = docs.withColumn(output_col, F.sort_array(matches))
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop rows where :func:`find_benchmark_items` finds a match, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        find_benchmark_items(docs, benchmark, settings, matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )
