"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are packed
with one bit per language in every slot, so the bitwise AND of an n-gram's slots gives all languages
that contain it. A text is assigned to the language with the highest n-gram hit rate, after
correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.values import lookup_value
from curbside.llm.batches import map_texts, split_words, window_hashes
from curbside.llm.expressions import WORD_PATTERN
from curbside.llm.frames import with_struct_fields
from curbside.workspace import scratch_tables, store

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
# Width and offsets of the bit fields in an n-gram's 64-bit hash that are used as slot indices.
SLOT_BITS = 20
SLOT_SHIFTS = (44, 24)
NUM_SLOTS = 1 << SLOT_BITS
# The filters use 1 MB per eight languages.
MAX_LANGUAGES = 512
# Minimum relative frequency of an n-gram in its language. This caps a filter at 200,000 n-grams.
MIN_FREQUENCY = 5e-6
# Exclude n-grams over this many times as frequent in another language; they come from quoted text.
MAX_DOMINANCE = 5.0

NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M}\n ]+\p{M}*|(?<= )\p{M}+")
PREDICTION_SCHEMA = "lang_pred string, lang_score double"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``languages[i]`` uses bit ``i % 8`` of ``planes[i // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and n-gram hit rate, corrected for false positives."""
        words = split_words(texts)
        ngrams, word_indices = _hash_ngrams(words.vocabulary)

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return words.total(np.bincount(indices, minlength=len(words.vocabulary)))

        ngram_counts = count_per_text(word_indices)
        best_index = np.zeros(len(texts), np.int64)
        best_score = np.full(len(texts), -np.inf)
        for index, is_hit in enumerate(self._lookups(ngrams)):
            false_positive_rate = self.false_positive_rates[index]
            hit_rate = count_per_text(word_indices[is_hit]) / np.maximum(
                ngram_counts, 1
            )
            corrected_rate = (hit_rate - false_positive_rate) / (
                1 - false_positive_rate
            )
            is_better = (corrected_rate > best_score) & (ngram_counts > 0)
            best_index[is_better], best_score[is_better] = (
                index + 1,
                corrected_rate[is_better],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(best_index)
        scores = pa.array(best_score.clip(0, 1))
        return pa.StructArray.from_arrays(
            [predictions, scores], ["lang_pred", "lang_score"]
        )

    def _lookups(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one boolean mask per language, marking the n-grams found in its filter."""
        slots = [
            (ngrams.view(np.int64) >> shift) & (NUM_SLOTS - 1) for shift in SLOT_SHIFTS
        ]
        for plane_index, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            for bit in range(min(8, len(self.languages) - 8 * plane_index)):
                yield (masks & (1 << bit)) != 0


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and the index of the word each one came from.

    Words are case-folded, and each run of letters is padded with a space at both ends.
    """
    joined = " " + " \n ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(
        NON_WORD_PATTERN.sub(" ", joined).casefold().encode("utf-32-le"), np.uint32
    )
    char_to_word = np.cumsum(code_points == ord("\n"), dtype=np.int32)
    is_letter = code_points > ord(" ")
    values = code_points.astype(np.uint64)
    ngrams, word_indices = [], []
    for order in NGRAM_ORDERS:
        hashes = window_hashes(values, order)
        letter_masks = [
            is_letter[shift : shift + len(hashes)] for shift in range(order)
        ]
        is_valid = (
            np.all(letter_masks[1:-1], axis=0)
            if order > 2
            else np.any(letter_masks, axis=0)
        )
        ngrams.append(hashes[is_valid])
        word_indices.append(char_to_word[: len(hashes)][is_valid])
    return np.concatenate(ngrams), np.concatenate(word_indices)


def fit_language_filters(
    labelled: DataFrame, texts_per_language: int = 2000
) -> LanguageFilters:
    """Fit one Bloom filter per language from the ``text`` and ``lang`` columns.

    About ``texts_per_language`` full texts per language are sampled by hash and deduplicated. Rows
    with a null in either column are ignored. If no rows remain, the result has no languages.
    """
    labelled = labelled.select("lang", "text").dropna()
    row_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not row_counts:
        return _build_filters((), [])
    sample_rate = lookup_value(
        F.col("lang"), {lang: texts_per_language / n for lang, n in row_counts.items()}
    )
    sample = labelled.filter(
        F.pmod(F.xxhash64("text"), 2**40) < sample_rate * 2**40
    ).distinct()
    word = F.explode(
        F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(WORD_PATTERN), 0)
    )
    word_counts = (
        sample.select("lang", word.alias("word")).groupBy("lang", "word").count()
    )
    ngrams = word_counts.mapInArrow(_count_ngrams, "lang string, gram long, count long")
    with scratch_tables(labelled.sparkSession):
        ngram_counts = store(
            ngrams.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals_by_lang = dict(
            sorted(ngram_counts.groupBy("lang").sum("count").collect())
        )
        return _build_filters(
            tuple(totals_by_lang), _build_bit_planes(ngram_counts, totals_by_lang)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams, word_indices = _hash_ngrams(batch["word"])
        table = pa.table(batch.select(["lang", "count"]).take(word_indices))
        table = table.append_column("gram", pa.array(ngrams.view(np.int64)))
        partial_counts = table.group_by(["lang", "gram"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from partial_counts.rename_columns({"count_sum": "count"}).to_batches()


def _build_bit_planes(
    ngram_counts: DataFrame, totals_by_lang: dict[str, int]
) -> list[np.ndarray]:
    """Build one bit plane per eight languages, collecting at most ``NUM_SLOTS`` rows at a time."""
    if not totals_by_lang:
        return []
    index = lookup_value(
        F.col("lang"), {lang: index for index, lang in enumerate(totals_by_lang)}
    )
    frequencies = ngram_counts.select(
        "gram",
        index.alias("index"),
        (F.col("count") / lookup_value(F.col("lang"), totals_by_lang)).alias("own"),
    ).filter(F.col("own") >= MIN_FREQUENCY)
    selected_ngrams = frequencies.withColumn(
        "top", F.expr("max(own) OVER (PARTITION BY gram)")
    ).filter(F.col("own") * MAX_DOMINANCE >= F.col("top"))
    slots = [
        F.shiftright("gram", shift).bitwiseAND(NUM_SLOTS - 1) for shift in SLOT_SHIFTS
    ]
    masks = store(
        selected_ngrams.withColumn("slot", F.explode(F.array(*slots)))
        .groupBy(F.expr("index div 8").alias("plane"), "slot")
        .agg(F.expr("bit_or(shiftleft(1, index % 8))").alias("mask"))
    )
    planes = [np.zeros(NUM_SLOTS, np.uint8) for _ in range(0, len(totals_by_lang), 8)]
    for plane_index, plane in enumerate(planes):
        plane_masks = masks.filter(F.col("plane") == plane_index).toArrow()
        plane[plane_masks["slot"].to_numpy()] = plane_masks["mask"].to_numpy()
    return planes


def _build_filters(
    languages: tuple[str, ...], planes: list[np.ndarray]
) -> LanguageFilters:
    fill_ratios = [
        ((planes[index // 8] >> index % 8) & 1).mean()
        for index in range(len(languages))
    ]
    return LanguageFilters(
        languages, np.array(planes), np.array(fill_ratios) ** len(SLOT_SHIFTS)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Append ``lang_pred`` and ``lang_score`` (0 to 1), computed from each row's full ``text``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the filters
    have no languages. Ties go to the first language by name. Rows are scored independently, so
    duplicate rows are preserved and empty input stays empty.
    """
    return with_struct_fields(
        docs, map_texts(F.col("text"), filters.predict, PREDICTION_SCHEMA)
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text is in a known language with a score of at least ``min_score``.

    Rows are returned unchanged. If the filters have no languages, only texts without any letters
    are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = map_texts(F.col("text"), filters.predict, PREDICTION_SCHEMA)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["lang_score"] >= min_score)
    )
