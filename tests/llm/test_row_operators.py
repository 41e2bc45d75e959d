"""Shared contract tests for operators that append columns, using edge-case rows and schemas."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from curbside.llm import (
    bpe,
    compression,
    contamination,
    language,
    licenses,
    line_rules,
    pii,
    urls,
)
from curbside.llm.queries import default_codec
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, random_sentence

NATIVE_OPERATORS = ("pii", "licenses")
OPERATORS = (
    *NATIVE_OPERATORS,
    "language",
    "compression",
    "urls",
    "bpe",
    "line_rules",
    "contamination",
)


@pytest.fixture(scope="module")
def operators(spark):
    rng = random.Random(0)
    train_docs = documents(spark, [random_sentence(rng, 40) for _ in range(8)])
    train_docs = train_docs.withColumns(
        {"lang": F.lit("xx"), "quality": F.col("doc_id") % 2}
    )
    filters = language.fit_language_filters(train_docs)
    codec = default_codec(spark)
    classifier = compression.fit_compression_classifier(train_docs, train_docs)
    benchmark = train_docs.withColumnRenamed("doc_id", "item_id")
    return {
        "pii": lambda docs: pii.detect_pii(docs, pii.default_detector(spark)),
        "licenses": licenses.scan_licenses,
        "language": lambda docs: language.identify_languages(docs, filters),
        "compression": lambda docs: compression.score_quality(docs, classifier),
        "urls": urls.judge_urls,
        "bpe": lambda docs: bpe.decode_tokens(bpe.encode_texts(docs, codec), codec),
        "line_rules": line_rules.apply_quality_rules,
        "contamination": lambda docs: contamination.find_benchmark_items(
            docs, benchmark
        ),
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path, operators, name
):
    ids = [*range(len(EDGE_CASE_TEXTS)), 5, None]
    invalid_utf8 = spark.range(99, 100).select("id", F.lit(b"a\xff b").cast("string"))
    docs = documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[5], "no id"], ids).union(
        invalid_utf8
    )
    docs.withColumn("url", F.col("text")).coalesce(1).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))

    empty_result = operators[name](docs.filter(F.col("doc_id") < 0))
    assert empty_result.collect() == []
    added_cols = empty_result.columns[len(docs.columns) :]
    passthrough_cols = ["found", "FOUND_", "value", "x", "count", "start", "a.b"]
    docs_with_collisions = docs.select(
        "*", *(F.lit("mine").alias(col) for col in passthrough_cols + added_cols)
    )
    result = operators[name](docs_with_collisions)

    assert result.columns == docs_with_collisions.columns
    assert result.select(*added_cols).dtypes == empty_result.select(*added_cols).dtypes
    rows = result.drop("text", "url").collect()
    assert len(rows) == len(ids) + 1
    assert all(row[col] == "mine" for row in rows for col in passthrough_cols)
    assert all(
        row[col] is not None for row in rows for col in added_cols if col != "rule"
    )
    duplicate_outputs = [row[1:] for row in rows if row.doc_id in (5, 6)]
    assert duplicate_outputs == duplicate_outputs[:1] * 3
    null_text_output, empty_text_output = (
        row[1:] for row in rows if row.doc_id in (0, 1)
    )
    assert null_text_output == empty_text_output

    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert ("Python" not in plan) == (name in NATIVE_OPERATORS)
