"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import bpe, contamination, language, pii, similarity
from curbside.llm.queries import default_codec
from curbside.sources.tables import load_table
from curbside.workspace import scratch_tables, store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return language.keep_known_languages(docs, language.fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ``doc_id`` per group."""
    return similarity.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of an item in the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, which is null for null text."""
    redacted_df = pii.redact_pii(docs, pii.default_detector(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a ``round_trips`` flag and ``n_tokens``."""
    encoded_df = bpe.encode_texts(docs, default_codec(spark), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as persist_result:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
