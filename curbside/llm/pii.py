"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce candidate spans, which may overlap. Well-formed values are always
accepted. The rest are scored by boosted trees on format and context features, then filtered by a
per-kind threshold. Everything runs as one column expression, so the text stays in the JVM and is
not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.values import lookup_value
from curbside.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from curbside.llm.expressions import (
    bind,
    extract_span_texts,
    null_to_empty,
    prefix_scan,
)
from curbside.llm.pii_candidates import PII_KINDS, candidates, features
from curbside.llm.pii_examples import generate_synthetic_examples
from curbside.workspace import store

# Never select a span that the model scores as more likely non-PII than PII.
MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree model that scores candidates, with a minimum score for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: Column) -> Column:
        """Return the detected PII spans, sorted by start offset and then by kind."""

        def score_candidate(candidate: Column) -> Column:
            score = F.when(candidate["is_certain"], 1.0).otherwise(
                self.trees.probability(features(candidate))
            )
            fields = [
                candidate[key].alias(key)
                for key in ("start", "end", "kind", "is_certain")
            ]
            return F.struct(*fields, score.alias("score"))

        def is_selected(span: Column) -> Column:
            return span["is_certain"] | (
                span["score"] >= lookup_value(span["kind"], self.thresholds)
            )

        def sort_key(span: Column) -> list[Column]:
            rank = lookup_value(
                span["kind"], {kind: rank for rank, kind in enumerate(PII_KINDS)}
            )
            return [span["start"], rank, span["end"]]

        selected = F.filter(
            F.transform(candidates(null_to_empty(text)), score_candidate), is_selected
        )
        return _sort_spans(_drop_nested_uncertain_spans(selected), sort_key)


def _sort_spans(spans: Column, key) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(F.array(*key(span)), span.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def _drop_nested_uncertain_spans(spans: Column) -> Column:
    """Drop uncertain spans contained in another span, since they would redact nothing extra."""

    def outer_first_key(span: Column) -> list[Column]:
        return [span["start"], -span["end"], -span["is_certain"].cast("int")]

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["is_certain"] | (span["end"] > max_ends[i]),
        )

    return bind(
        _sort_spans(spans, outer_first_key),
        lambda sorted_spans: bind(
            _preceding_max_ends(sorted_spans),
            lambda max_ends: drop_nested(sorted_spans, max_ends),
        ),
    )


def _preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def fit_detector(
    annotated_docs: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 100_000,
    n_trees: int = 16,
    max_depth: int = 5,
) -> PiiDetector:
    """Train a detector on ``text`` and its ground-truth ``spans`` (``start``, ``end``, ``kind``).

    Up to ``max_candidates`` candidates are sampled by hash. Candidates from three quarters of the
    texts train the model. The rest are held out to calibrate, per kind, the lowest threshold that
    reaches ``min_precision``. If none does, only well-formed values of that kind are detected.
    """

    def contains_candidate(span: Column) -> Column:
        candidate = F.col("found")
        is_inside = (span["start"] <= candidate["start"]) & (
            candidate["end"] <= span["end"]
        )
        return is_inside & (span["kind"] == candidate["kind"])

    examples = store(
        annotated_docs.select(
            "text", "spans", F.explode(candidates(null_to_empty("text"))).alias("found")
        )
        .filter(~F.col("found.is_certain"))
        .select(
            "found",
            F.coalesce(F.exists("spans", contains_candidate), F.lit(False)).alias(
                "is_true"
            ),
            F.xxhash64("text").alias("lot"),
        )
        .orderBy("lot", "found")
        .limit(max_candidates)
        .select(
            "found.kind",
            features(F.col("found")).alias("features"),
            F.col("is_true").cast("int").alias("label"),
            (F.pmod("lot", 4) == 0).alias("calibrates"),
        )
    )
    model = fit_boosted_trees(examples.filter(~F.col("calibrates")), n_trees, max_depth)
    return PiiDetector(
        model, _fit_thresholds(examples.filter("calibrates"), model, min_precision)
    )


def _fit_thresholds(
    examples: DataFrame, model: BoostedTrees, min_precision: float
) -> dict[str, float]:
    score_bucket = (F.floor(model.probability(F.col("features")) * 100) / 100).alias(
        "threshold"
    )
    window = Window.partitionBy("kind").orderBy(F.desc("threshold"))
    thresholds_df = (
        examples.select("kind", "label", score_bucket)
        .groupBy("kind", "threshold")
        .agg(F.sum("label").alias("right"), F.count("*").alias("selected"))
        .withColumn(
            "precision", F.sum("right").over(window) / F.sum("selected").over(window)
        )
        .filter(
            (F.col("precision") >= min_precision)
            & (F.col("threshold") >= MIN_THRESHOLD)
        )
        .groupBy("kind")
        .min("threshold")
    )
    return dict.fromkeys(PII_KINDS, float("inf")) | dict(thresholds_df.collect())


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on synthetic examples, cached for the session."""
    return fit_detector(generate_synthetic_examples(spark))


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Scan the full ``text`` and add the detected PII as ``pii_spans``.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, a ``score``,
    and an ``is_certain`` flag for well-formed values. Spans may overlap; those with the same start
    follow the order of ``PII_KINDS``. Null or empty text has no spans. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output.
    """
    return docs.withColumn("pii_spans", detector.spans(F.col("text")))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags such as ``<EMAIL>``; overlapping spans merge under the first tag."""

    def replace_spans(pii_spans: Column, max_ends: Column) -> Column:
        def get_gap(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(pii_spans, i)["start"], F.length(text))
            return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

        def append_tag(gap_text: Column, i: Column) -> Column:
            span = F.get(pii_spans, i)
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.concat(
                gap_text, F.when(span["start"] >= max_ends[i], tag).otherwise("")
            )

        return F.array_join(
            F.transform(
                extract_span_texts(text, F.transform(max_ends, get_gap)), append_tag
            ),
            "",
        )

    def redact_if_detected(pii_spans: Column) -> Column:
        redacted = bind(
            _preceding_max_ends(pii_spans),
            lambda max_ends: replace_spans(pii_spans, max_ends),
        )
        return F.when(F.size(pii_spans) > 0, redacted).otherwise(text)

    return bind(spans, redact_if_detected)


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact PII in ``text``, keeping every row. Null text stays null."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), detector.spans(F.col("text")))
    )
