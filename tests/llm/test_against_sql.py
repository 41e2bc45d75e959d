"""Compare the text queries' exactly specified columns with SQL on sample and edge-case data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.llm import queries, queries_sql
from curbside.workspace import run_concurrently
from tests.comparison import assert_same_rows, run_sql
from tests.llm.made_up import EDGE_CASE_TEXTS

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://com",
    "HTTP://WWW.Example.COM/en/?u=x://y.net/es/",
]
EDGE_CASE_URLS += [
    "a://notexample.com/en/",
    "://İ.net/fr/#x",
    "h://net/es",
    "h://a.net:80/es/\n/",
]
REPETITION_TEXTS = [
    "a b c d e f g h " * 2 + "x",
    "a " * 9,
    "l\nl\n \n \nl\r\nl",
    "A B",
    "a\tb",
    "É",
    "é",
]


@pytest.fixture(scope="module")
def odd_texts_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("texts")
    texts = EDGE_CASE_TEXTS[:-1] + REPETITION_TEXTS
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"page_id": range(9), "url": EDGE_CASE_URLS}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_RULES),
        (queries.quality_rule_report, queries_sql.WORD_AND_LINE_COUNTS),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["urls", "quality_rules", "near_duplicates"],
)
def test_query_matches_reference_sql(
    spark, sample_dir, odd_texts_dir, query, statement
):
    data_dirs = [sample_dir, odd_texts_dir]
    results = run_concurrently(
        spark, lambda data_dir: query(spark, data_dir).toArrow(), data_dirs
    )
    for data_dir, result in zip(data_dirs, results):
        expected = run_sql(statement, data_dir)
        assert_same_rows(result.select(expected.schema.names), expected)
