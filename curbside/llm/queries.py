"""Queries that run the text operators on the tables in a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    bpe,
    chat,
    compression,
    contamination,
    language,
    pii,
    similarity,
)
from curbside.llm.expressions import assign_fold
from curbside.llm.licenses import scan_licenses
from curbside.llm.line_rules import apply_quality_rules
from curbside.llm.pii_candidates import PII_KINDS
from curbside.llm.urls import ALLOW, BLOCK, UrlRule, judge_urls
from curbside.operators.joins import broadcast_if_small
from curbside.sources.tables import load_table
from curbside.workspace import store

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_SCORE_THRESHOLD = 0.3
SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a digest of the well-formed ones.

    Spans are serialised as comma-separated ``kind:start:end`` entries.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("certain", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    detections = pii.detect_pii(
        _load_documents(spark, data_dir), pii.default_detector(spark)
    )
    return detections.withColumn(
        "certain", F.filter("pii_spans", lambda s: s["is_certain"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(F.col("certain")), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def chat_digests(
    events: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format a chat log, parse it back, and return counts and digests per conversation.

    Each part is parsed in the task that formats it. Digests are computed sequentially, so only
    multipart conversations need an extra shuffle to concatenate their text into one row.
    """
    multipart_ids = chat.find_multipart_conversations(events, turns_per_part).toDF(
        "split_id"
    )
    multipart_ids = broadcast_if_small(store(multipart_ids))
    is_multipart = events["conv_id"].eqNullSafe(multipart_ids["split_id"])
    single_part, multipart = (
        _summarise_formatted_parts(
            chat.format_conversations(
                events.join(multipart_ids, is_multipart, how), turns_per_part
            )
        )
        for how in ("anti", "semi")
    )

    def concat_parts(text_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", text_col)))[text_col], ""
        )

    merged = multipart.groupBy("conv_id").agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("n_turns", "formatted_chars")
        ),
        *(concat_parts(text_col).alias(text_col) for text_col in ("turns", "loss")),
    )
    conversations = single_part.drop("part").unionByName(merged)
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _summarise_formatted_parts(parts: DataFrame) -> DataFrame:
    def serialise_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    formatted = F.col("formatted")
    return parts.withColumn("turns", chat.parse_turns(formatted)).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        F.array_join(F.transform("turns", serialise_turn), "").alias("turns"),
        F.array_join(chat.extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (assign_fold("doc_id", 3) == 1).alias("held_out")
    )
    filters = language.fit_language_filters(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = _load_documents(spark, data_dir)
    is_held_out = assign_fold("doc_id", 5) == 0
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = compression.score_quality(
        docs, compression.fit_compression_classifier(docs, labels)
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_SCORE_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the site rules, falling back to the URL term blocklist."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.BytePairCodec:
    """Load the byte-level BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    # A path without a scheme is local to the submitting machine, regardless of Spark's default FS.
    directory = (
        directory if ":" in directory else f"file://{os.path.abspath(directory)}"
    )
    return bpe.load_codec(spark, f"{directory}/{TOKENIZER_FILE}")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = default_codec(spark, tokenizer_dir)
    return bpe.decode_tokens(
        bpe.encode_texts(_load_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, filter result and fraction removed by line cleaning."""
    return apply_quality_rules(_load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence sentences, licences and licence category detected in each document."""
    return scan_licenses(_load_documents(spark, data_dir)).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and link count."""
    return similarity.similarity_classes(_load_documents(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and matching benchmark item, with the edit distance."""
    benchmark = load_table(spark, data_dir, "benchmark")
    matches = contamination.find_benchmark_items(
        _load_documents(spark, data_dir), benchmark
    )
    return matches.select("doc_id", F.inline_outer("benchmark_matches")).dropna(
        subset="edits"
    )
