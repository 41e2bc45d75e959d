"""Synthetic test texts covering typical inputs and edge cases."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "word",
    "Tied text, twice.",
    "Tied text, twice.",
    "12345 !!! ???",
    "\ufeffa\u00a0b\u2003c\x1fd\x85e \x00 nul",
    "Größe İstanbul ǅ ﬁn e\u0301 \u0301 😀👩‍👩‍👧 𝒳 日本語のテキスト  あ",
    "a" * 20_000,
    "one long line " * 30_000,
]


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` random words; duplicates are unlikely."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_sentence(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a sentence of ``count`` random words."""
    return " ".join(words(rng, count, alphabet)).capitalize() + "."


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``; ``doc_id`` defaults to the list index."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()
