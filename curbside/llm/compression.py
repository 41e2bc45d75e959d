"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. The bytes saved by the good
dictionary relative to the bad one are normalised for text size, then converted to a probability by
Platt scaling (Platt, 1999) on labelled texts held out from dictionary training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts
from curbside.llm.expressions import null_to_empty
from curbside.operators.joins import broadcast_if_small
from curbside.workspace import scratch_tables, store

GOOD, BAD = 1, 0
COMPRESSION_LEVEL = 3
# Dictionary training limits: passages per label and characters per passage.
PASSAGES, PASSAGE_CHARS = 4096, 1024
# The trainer needs sample data several times the size of the dictionary.
EXAMPLES_PER_BYTE = 4
# Trainer segment size (k) and d-mer size (d) in bytes. Short segments work better on small samples.
SEGMENT_PARAMS = {"k": 50, "d": 6}


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of Zstandard dictionaries, trained on good and bad texts respectively."""

    good: bytes
    bad: bytes

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the normalised number of bytes saved by the good dictionary for each text.

        Savings are divided by the square root of the summed compressed sizes, because noise grows
        at that rate. Dividing by the full size would dilute the signal in long texts, which are
        mostly compressed against their own earlier content.
        """
        encoded = texts.cast(pa.large_binary()).to_pylist()
        good_sizes, bad_sizes = (
            _compressed_sizes(encoded, dictionary)
            for dictionary in (self.good, self.bad)
        )
        return pa.array((bad_sizes - good_sizes) / np.sqrt(bad_sizes + good_sizes))


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array([len(compressor.compress(text)) for text in texts])


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries and the coefficients that map their savings to the log-odds of a good text."""

    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text is good."""
        savings = map_texts(text, self.dictionaries.savings, "double")
        return 1 / (1 + F.exp(-(self.slope * savings + self.intercept)))


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 10_000,
    dictionary_bytes: int = 110_000,
) -> CompressionClassifier:
    """Fit a classifier on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    ``quality`` is 1 for good and 0 for bad; nulls and other values are ignored. At most
    ``max_labels`` labels are sampled by hash. About half of the texts train the dictionaries and
    the rest are used for calibration, with duplicate texts always in the same split. If there are
    no labelled texts, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(GOOD, BAD))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_labels)
    )
    labelled = (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast_if_small(sampled_labels, rows=max_labels), "doc_id")
        .withColumn("calibrates", F.pmod(F.xxhash64("text"), 2) == 0)
    )
    with scratch_tables(docs.sparkSession):
        examples = store(labelled)
        dictionaries = _build_dictionaries(
            examples.filter(~F.col("calibrates")), dictionary_bytes
        )
        savings_col = map_texts(F.col("text"), dictionaries.savings, "double").alias(
            "saving"
        )
        calibration_rows = (
            examples.filter("calibrates")
            .select(savings_col, "quality")
            .take(max_labels)
        )
    savings, is_good = np.array(sorted(calibration_rows), float).reshape(-1, 2).T
    return CompressionClassifier(dictionaries, *_calibrate(savings, is_good))


def _build_dictionaries(examples: DataFrame, max_bytes: int) -> CompressionDictionaries:
    """Train both dictionaries with the same target size to avoid biasing the comparison."""
    good_passages, bad_passages = (
        _sample_passages(examples.filter(F.col("quality") == label))
        for label in (GOOD, BAD)
    )
    available_bytes = min(
        sum(map(len, passages)) for passages in (good_passages, bad_passages)
    )
    size = min(max_bytes, available_bytes // EXAMPLES_PER_BYTE)
    return CompressionDictionaries(
        _train_dictionary(good_passages, size), _train_dictionary(bad_passages, size)
    )


def _sample_passages(examples: DataFrame) -> list[bytes]:
    """Split texts into passages, deduplicate them and sample up to ``PASSAGES`` by hash."""
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    distinct_passages = examples.select(F.explode(passages).alias("passage")).distinct()
    sampled_rows = distinct_passages.orderBy(F.xxhash64("passage")).take(PASSAGES)
    return [row.passage.encode() for row in sampled_rows]


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw passages if there is too little data."""
    try:
        return zstandard.train_dictionary(
            size, passages, level=COMPRESSION_LEVEL, **SEGMENT_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[: size * EXAMPLES_PER_BYTE]


def _calibrate(savings: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept, smoothing labels to keep both finite."""
    n_good, n_bad = is_good.sum(), (1 - is_good).sum()
    if not n_good or not n_bad or not np.ptp(savings):
        return 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design_matrix = np.column_stack([savings, np.ones_like(savings)])
    # Use the curvature's upper bound of 1/4 so that the Newton steps never overshoot.
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(2000):
        delta = step_matrix @ (
            targets - (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        )
        coefficients += delta
        if np.abs(delta).max() < 1e-6:
            break
    return float(coefficients[0]), float(coefficients[1])


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Append ``quality_score``, the probability that the full ``text`` is good.

    Null or empty text is scored as having zero savings. Rows are scored independently, so
    identical texts get the same score, duplicate rows are preserved, and empty input stays empty.
    """
    return docs.withColumn("quality_score", classifier.score(F.col("text")))
