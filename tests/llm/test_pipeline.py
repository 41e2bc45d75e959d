"""End-to-end pipeline test. The corpus, including the email address, is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import bpe
from curbside.llm.queries import default_codec
from curbside.workspace import run_concurrently
from tests.llm.made_up import documents, random_sentence


def test_applies_all_stages_and_handles_empty_input(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [random_sentence(rng, 200) for _ in range(10)] + [
        random_sentence(rng, 50_000)
    ]
    benchmark_text = random_sentence(rng, 30)
    pii_prefix = random_sentence(rng, 50)
    null_id_text = random_sentence(rng, 50)
    rejected_texts = [
        None,
        "",
        "123",
        "Ένα κείμενο",
        clean_texts[0],
        clean_texts[1] + " More.",
    ]
    rejected_texts.append(f"{clean_texts[2][:300]} {benchmark_text}")
    texts = [*clean_texts, f"{pii_prefix} jo@example.org", *rejected_texts]
    ids = [*range(len(texts)), 3, None]
    docs = documents(spark, [*texts, clean_texts[3], null_id_text], ids).withColumns(
        {
            "lang": F.when(F.col("doc_id") < 8, "xx"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
            "matches": F.lit("mine"),
            "token_ids": F.lit("replaced"),
        }
    )
    data_dirs = [str(tmp_path / "full"), str(tmp_path / "empty")]
    for data_dir, df in zip(data_dirs, (docs, docs.limit(0))):
        df.write.parquet(f"{data_dir}/documents.parquet")
        benchmark = documents(spark, [benchmark_text]).toDF("item_id", "text")
        benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    result, empty_result = run_concurrently(
        spark, lambda path: corpus_pipeline.run(spark, path), data_dirs
    )

    rows = bpe.decode_tokens(result, default_codec(spark)).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == [
        null_id_text,
        *clean_texts,
        f"{pii_prefix} <EMAIL>",
    ]
    assert all(
        (r.n_chars, r.n_tokens) == (len(r.decoded), len(r.token_ids)) for r in rows
    )
    assert {(row.matches, row.round_trips) for row in rows} == {("mine", True)}
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()
