"""Test benchmark search against dynamic-programming edit distance. All items are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import contamination
from curbside.llm.contamination import BenchmarkIndex, SearchSettings
from curbside.llm.edit_embedding import find_best_substring_match
from curbside.llm.queries import contaminated_documents
from tests.llm.made_up import column, documents, words


def find_best_match_dp(item: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row), row.index(min(row))


def apply_random_edits(rng: random.Random, item: list[str], edits: int) -> list[str]:
    item = list(item)
    for _ in range(edits):
        pos, (new_word,) = rng.randrange(len(item)), words(rng, 1)
        item[pos : pos + 1] = rng.choice([[], [new_word], [new_word, item[pos]]])
    return item


@settings(max_examples=300, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dp_reference(item, text):
    assert find_best_substring_match(item, text) == find_best_match_dp(item, text)


def test_recall_and_precision_across_edit_distances():
    rng = random.Random(11)
    items = [words(rng, size) for size in [*range(5, 70), 150, 300]]
    cases = []
    for item_id, item in enumerate(items):
        for edits in [0, 1, *[len(item) // 5] * 8, len(item) // 5 + 1, len(item) // 2]:
            text = words(rng, rng.choice([0, 9])) + apply_random_edits(rng, item, edits)
            cases.append((item_id, text + words(rng, rng.choice([0, 9]))))
    index = BenchmarkIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], SearchSettings()
    )
    results = index.search(pa.array([" ".join(text) for _, text in cases])).to_pylist()
    hits = []
    for (item_id, text), matches in zip(cases, results):
        edits, end = find_best_match_dp(items[item_id], text)
        expected = [{"item_id": item_id, "edits": edits, "end_word": end}]
        if edits > len(items[item_id]) // 5:
            assert matches == []
        elif edits == 0:
            assert matches == expected
        else:
            assert matches in (expected, [])
            hits.append(bool(matches))
    assert sum(hits) >= 0.98 * len(hits)


def test_no_false_negatives_or_false_positives_on_sample(spark, sample_dir):
    docs, items = (
        [(row[0], row[1].casefold()) for row in pq.read_table(path).to_pandas().values]
        for path in (
            f"{sample_dir}/documents.parquet",
            f"{sample_dir}/benchmark.parquet",
        )
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = {row[:2] for row in contaminated_documents(spark, sample_dir).collect()}
    assert expected and actual == expected


def test_handles_edge_case_items_and_multi_block_benchmark(spark):
    question = "Wie groß ist die Summe aller Zahlen bis zehn?"
    chinese = "一个三角形的内角和是多少度"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, chinese),
        (3, None),
        (4, "Yes."),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean_texts = ["Yes. Wie groß ist die Summe", "aller Zahlen bis zehn?", None]
    long_text = "pad " * 300_000 + question.upper().replace(" ", " |\n")
    docs = documents(spark, [*clean_texts, long_text, f"问：{chinese}？"])
    for search_settings in (SearchSettings(), SearchSettings(block_chars=40)):
        result_df = contamination.find_benchmark_items(docs, benchmark, search_settings)
        matches = [
            [tuple(m.values()) for m in hits]
            for hits in column(result_df, "benchmark_matches")
        ]
        assert matches == [
            [],
            [],
            [],
            [(1, 0, 300_009), (2, 0, 300_009)],
            [(None, 0, 14)],
        ]
    assert (
        column(contamination.drop_contaminated(docs, benchmark), "text") == clean_texts
    )
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 5
