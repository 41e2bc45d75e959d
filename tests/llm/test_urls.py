"""URL filtering tests on synthetic URLs."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from curbside.llm import urls
from curbside.llm.queries import SITE_RULES

CASES = {
    "https://casino.example.org/": (None, "block"),
    "https://example.org/?q=%43ASINO24": (None, "block"),
    "https://casinoroyale.example.org/essex/alphabet": (None, "allow"),
    "https://cheap-pills.example.org/": (None, "block"),
    "https://example.org/pills/pills/pills": (None, "allow"),
    "https://example.org/free-cheap": (None, "allow"),
    "https://example.org/free-cheap-prize": (None, "block"),
    "casino": (None, "block"),
    "https://casino.example.com/de/": ("com/", "allow"),
    "https://a.example.com/en/x": ("example.com/en/", "block"),
    "https://m.WWW.example.com/en/": ("www.example.com/en/", "allow"),
    "https://example.net/fr/1#top": ("net/fr/", "block"),
    "https://internet/fr/": (None, "allow"),
    None: (None, "allow"),
}


def test_site_rules_take_precedence_over_term_blocklist(spark):
    pages = spark.createDataFrame([(url,) for url in CASES], "url string")
    rows = urls.judge_urls(pages, SITE_RULES).collect()
    assert {row.url: (row.rule, row.verdict) for row in rows} == CASES


def test_blocklist_hits_match_regex_reference():
    blocklist = urls.TermBlocklist(("ab", "a-b"), {"b": 0.5, "aba": 0.25, "ab": 0.5})
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab-1", k=rng.randint(0, 14))) for _ in range(2000)]
    for text, hits in zip(texts, blocklist.hits(pa.array(texts)).to_pylist()):
        strict, soft = (
            [term for term in terms if re.search(f"(?<![ab]){term}(?![ab])", text)]
            for terms in (["a-b", "ab"], ["aba", "b"])
        )
        assert list(hits.values()) == [strict, soft, sum(map(blocklist.soft.get, soft))]
    assert (
        urls.TermBlocklist((), {}).hits(pa.array(["ab"]))[0]["soft_weight"].as_py() == 0
    )
