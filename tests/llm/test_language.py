"""Test language identification on held-out data and synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from curbside.llm import language
from curbside.llm.queries import language_predictions
from tests.llm.made_up import column, documents, random_sentence


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    rows = sorted(language_predictions(spark, sample_dir).collect())
    labels = docs["lang"].to_pylist()
    correct = [
        row.lang_pred == lang
        for row, lang in zip(rows, labels, strict=True)
        if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
    assert all(0 <= row.score <= 1 for row in rows)

    masked_labels = ["zz" if row.held_out else lang for row, lang in zip(rows, labels)]
    pq.write_table(
        docs.set_column(2, "lang", [masked_labels]), tmp_path / "documents.parquet"
    )
    assert sorted(language_predictions(spark, str(tmp_path)).collect()) == rows


def test_handles_many_languages_ties_and_texts_without_letters(spark):
    rng = random.Random(4)
    cyrillic = "".join(map(chr, range(0x430, 0x450)))
    alphabets = {f"l{n:02}": cyrillic[2 * n : 2 * n + 5] for n in range(11)}
    train_rows = [
        (lang, random_sentence(rng, 300, chars))
        for lang, chars in alphabets.items()
        for _ in range(30)
    ]
    train_rows += [("twin", text) for lang, text in train_rows if lang == "l03"]
    train_rows += [(None, "xyz"), ("void", None), ("digits", "123")]
    filters = language.fit_language_filters(
        spark.createDataFrame(train_rows, "lang string, text string"),
        texts_per_language=15,
    )
    assert filters.languages == (*alphabets, "twin")

    texts = [random_sentence(rng, 15, chars).upper() for chars in alphabets.values()]
    docs = documents(spark, [*texts, None, "", "12 ?! \u0301 😀", "unheard of"])
    predictions = language.identify_languages(docs, filters)
    assert column(predictions, "lang_pred")[:-1] == [*alphabets, *["und"] * 3]
    assert column(predictions, "lang_pred")[-1] in filters.languages
    assert column(language.keep_known_languages(docs, filters), "text") == texts


def test_corrects_for_false_positives_in_saturated_bloom_filter():
    text = random_sentence(random.Random(5), 2000)
    ngram_hashes, _ = language._hash_ngrams(pa.array(text.split()[:100]))
    filter_bits = (np.random.default_rng(0).random(language.NUM_SLOTS) < 0.9).astype(
        np.uint8
    )
    for shift in language.SLOT_SHIFTS:
        filter_bits[
            (ngram_hashes.view(np.int64) >> shift) & (language.NUM_SLOTS - 1)
        ] |= 2
    corrected = language._build_filters(("crowded", "sparse"), [filter_bits])
    uncorrected = language.LanguageFilters(
        corrected.languages, corrected.planes, np.zeros(2)
    )
    assert uncorrected.predict(pa.array([text]))[0]["lang_pred"].as_py() == "crowded"
    assert corrected.predict(pa.array([text]))[0]["lang_pred"].as_py() == "sparse"


def test_drops_only_texts_without_letters_when_labels_are_missing(spark):
    docs = documents(spark, ["some text", "123", None])
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    filters = language.fit_language_filters(docs)
    assert (
        column(language.identify_languages(docs, filters), "lang_pred") == ["und"] * 3
    )
    assert column(language.keep_known_languages(docs, filters), "text") == ["some text"]
