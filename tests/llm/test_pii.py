"""PII detection and redaction tests, using a regex reference. All values are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from curbside.llm import pii
from curbside.llm.pii_examples import generate_synthetic_examples
from curbside.llm.queries import personal_data_report
from tests.llm.made_up import column, documents


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return pii.default_detector(spark)


def test_certain_spans_match_regex_reference_on_random_texts(spark, detector):
    fragments = [
        *"@.-_+ ()\n😀é",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "+49 ",
        "555 1234",
    ]
    fragments += [
        "4111111111111111",
        "4111-1111 1111-1111",
        "a@b.c",
        "1.1.1.1",
        "000000000000",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4@5.6", "+000000000000"]
    detected_spans = column(
        pii.detect_pii(documents(spark, texts), detector), "pii_spans"
    )
    for text, spans in zip(texts, detected_spans):
        certain_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["is_certain"]
        ]
        assert certain_spans == find_reference_spans(text), text


def test_report_hashes_and_counts_certain_spans(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = sorted(personal_data_report(spark, sample_dir).collect())
    for text, row in zip(texts, rows, strict=True):
        spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_RULES
        )
        assert set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans


def test_held_out_recall_and_false_positive_rate(spark, detector):
    rows = pii.detect_pii(
        generate_synthetic_examples(spark, 2000, seed=99), detector
    ).collect()
    positives = [r for r in rows if r.spans]
    negatives = [r for r in rows if not r.spans]
    covered = [
        any(
            s.start <= row.spans[0].start and row.spans[0].end <= s.end
            for s in row.pii_spans
        )
        for row in positives
    ]
    assert sum(covered) >= 0.95 * len(positives)
    # 10% of long numbers pass the Luhn check and are flagged regardless of the tree model's output.
    flagged_by_model = [
        any(not span.is_certain for span in row.pii_spans) for row in negatives
    ]
    assert sum(flagged_by_model) <= 0.03 * len(negatives)
    assert sum(bool(row.pii_spans) for row in negatives) <= 0.05 * len(negatives)


def test_redaction_by_format_and_context(spark, detector):
    unchanged = [
        None,
        "",
        "order 415-555-0188",
        "On 2021-03-14 at 12:30:45",
        "look at example.com",
    ]
    cases = {
        "😀 jo@example.org\ufeff and 10.0.0.1": "😀 <EMAIL>\ufeff and <IP>",
        "call 415-555-0188 now": "call <PHONE> now",
        "jane [at] example [dot] com.": "<EMAIL>.",
        "4111111111111111 5500005555555559": "<CARD> <CARD>",
        "+1 (415) 555-0188 192.0.2.44": "<PHONE> <IP>",
        "see 1.2.3.4@example.org!": "see <EMAIL>!",
        "from 2001:db8::8a2e:7334": "from <IP>",
        **dict(zip(unchanged, unchanged)),
    }
    result = pii.redact_pii(documents(spark, list(cases)), detector)
    assert column(result, "text") == list(cases.values())


def test_redaction_handles_long_repetitive_text_and_many_matches(spark, detector):
    repetitive_texts = ["1" * 200_000, "1 " * 100_000, "a." * 100_000, "a@" * 20_000]
    texts = [*repetitive_texts, "a@b" + ".c" * 100_000, "é a@b.org " * 30_000]
    result = column(pii.redact_pii(documents(spark, texts), detector), "text")
    assert result == [*repetitive_texts, "<EMAIL>", "é <EMAIL> " * 30_000]
