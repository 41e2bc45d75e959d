"""Line-level quality rule tests on synthetic pages and the labelled sample."""

from __future__ import annotations

import random

from curbside.llm.line_rules import QualityThresholds, apply_quality_rules
from curbside.llm.queries import quality_rule_report
from tests.llm.made_up import column, documents, random_sentence

LINE_CASES = {
    "Home | News | Sport | Weather": "navigation",
    "« Previous page": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP$$$ really.": "punctuation",
    "": None,
    "She said: “It works.”\r": None,
    "A long line needs no full stop if it has ten words or more": None,
}


def test_removes_failing_lines_and_reports_reasons(spark):
    body = random_sentence(random.Random(10), 100)
    row = apply_quality_rules(
        documents(spark, ["\n".join([*LINE_CASES, body])])
    ).first()
    expected_removals = [
        (line_number, reason)
        for line_number, reason in enumerate(LINE_CASES.values(), 1)
        if reason
    ]
    assert row.removed_lines == expected_removals
    assert row.clean_text == "\n".join(
        [*(line for line in LINE_CASES if not LINE_CASES[line]), body]
    )
    assert row.kept


def test_max_lost_share_threshold_is_inclusive(spark):
    body = "a b c d e f g h i j k l m n o p q r s t u v w x y z 0 1 2 3 4 5 6 7 8."
    docs = documents(
        spark, [f"{body}\n{'x' * 30}", f"{body}\n{'x' * 31}", "Too short.", None]
    )
    result = apply_quality_rules(docs)
    assert column(result, "lost_share") == [0.3, 31 / 101, 0, 0]
    assert column(result, "kept") == [True, False, False, False]
    lenient_result = apply_quality_rules(
        docs, QualityThresholds(min_words=2, max_lost_share=0.5)
    )
    assert column(lenient_result, "kept") == [True, True, True, False]


def test_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = quality_rule_report(spark, sample_dir).join(labels, "doc_id").collect()
    good_kept = [row.kept for row in rows if row.quality and not row.base_failed]
    bad_kept = [row.kept for row in rows if not row.quality]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.15 * len(
        bad_kept
    )
