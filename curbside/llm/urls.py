"""URL filtering with a weighted term blocklist, overridden by explicit host and path rules."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts
from curbside.llm.expressions import null_to_empty
from curbside.llm.frames import with_struct_fields

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TERM_MATCHES_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)

# Terms typical of adult, gambling, pharma and spam sites. A single match blocks the URL.
STRICT_TERMS = tuple(
    "camgirls casino casinos cialis hentai keygen levitra porn porno pornography sportsbook viagra "
    "warez xxx".split()
)
# Ambiguous terms. Those with more legitimate uses have lower weights.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bet bets betting erotic escort escorts gambling jackpot nude payday pills poker "
        "replica roulette sex sexy slots spam torrent".split(),
        0.65,
    ),
    **dict.fromkeys(
        "ads bonus cash cheap click crack dating farm free girls hot loans pharmacy prize track "
        "tracker webcam win x".split(),
        0.35,
    ),
}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """A blocklist of lowercase terms.

    A URL is blocked by any strict term, or by distinct soft terms whose total weight reaches
    ``soft_limit``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 1.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.soft:
            automaton.add_word(term, (term, False))
        for term in self.strict:
            automaton.add_word(term, (term, True))
        automaton.make_automaton()
        return automaton

    def hits(self, urls: pa.Array) -> pa.StructArray:
        """Return the distinct strict and soft terms in each URL, and the total soft weight."""
        term_list_type = pa.list_(pa.string())
        fields = {
            "strict_terms": term_list_type,
            "soft_terms": term_list_type,
            "soft_weight": pa.float64(),
        }
        return pa.array(map(self._hits_of, urls.to_pylist()), pa.struct(fields))

    def _hits_of(self, url: str) -> tuple[list[str], list[str], float]:
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        matched_terms = {
            term: is_strict
            for end, (term, is_strict) in matches
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        }
        strict_terms = sorted(term for term in matched_terms if matched_terms[term])
        soft_terms = sorted(term for term in matched_terms if not matched_terms[term])
        return (
            strict_terms,
            soft_terms,
            round(sum(self.soft[term] for term in soft_terms), 9),
        )


DEFAULT_BLOCKLIST = TermBlocklist(STRICT_TERMS, SOFT_TERMS)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Add ``host``, ``path``, the terms matched in ``url``, ``rule`` and ``verdict``.

    The longest matching rule applies, with ties broken by input order. If none matches, ``rule`` is
    null and the blocklist applies. Terms are matched case-insensitively against the whole
    percent-decoded URL and must not be adjacent to a letter, so "essex" does not match.

    A URL that is null or has no ``://`` gets an empty host and path, and null URLs are allowed.
    Rows are evaluated independently, so duplicates are preserved and empty input stays empty.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    with_matches = with_struct_fields(
        parsed, map_texts(F.col("url"), vocabulary.hits, TERM_MATCHES_SCHEMA)
    )
    is_blocked = (F.size("strict_terms") > 0) | (
        F.col("soft_weight") >= vocabulary.soft_limit
    )
    rule_decisions = [
        F.when(
            _matches_rule(rule),
            _decision_struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    term_decision = _decision_struct(
        F.lit(None).cast("string"), F.when(is_blocked, BLOCK).otherwise(ALLOW)
    )
    return with_struct_fields(with_matches, F.coalesce(*rule_decisions, term_decision))


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
        "." + rule.host
    )
    return matches_host & F.col("path").startswith(rule.path)


def _decision_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))
