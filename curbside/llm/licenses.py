"""Rule-based license detection by sentence matching (German, Manabe and Inoue, 2010).

Sentences that contain legal keywords are normalised and mapped to known sentence IDs. Rules then
rewrite the ID sequence in priority order. Each rule consumes the IDs it matches, so BSD-3-Clause
is not also reported as BSD-2-Clause, whose text it contains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.expressions import bind, null_to_empty
from curbside.llm.frames import with_struct_fields

# In order of precedence. "reserved" is last because open licenses often say "all rights reserved".
CATEGORIES = RESTRICTED, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN, RESERVED = (
    "restricted",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)
UNKNOWN, NONE = "unknown", "none"

# Don't split on a single newline (notices are hard-wrapped) or after the "v." of a version.
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s++|\n[^\S\n]*+\n"
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]"
# Prefilter: a sentence with none of these keywords is irrelevant to licensing.
LEGAL_KEYWORD_PATTERN = LICENSE_KEYWORD_PATTERN + (
    r"|rights|permi[st]|redistribut|warrant|domain|advertis|commons|apache|gpl|bsd|cc(?:0|.by)"
)


@dataclass(frozen=True)
class LicenseRule:
    """Maps a sequence of consecutive sentence IDs to an SPDX license ID and category."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches a license grant, but not a bare mention or a negated grant."""
    not_negated = r"(?<!\b(?:not|never|no longer) [\w ]{0,24})"
    prefix = rf"(?:(?:under|subject to){not_negated}(?: the terms of)?|license identifier|^license)"
    return rf"{prefix}(?: the| an?)? (?:{name_pattern})"


def _license_notices() -> list[tuple[str, str, str]]:
    """Return (SPDX ID, category, name regex) for each license a single sentence can grant."""
    version_prefix = "(?:version |v ?)?"
    notices = [
        ("MIT", PERMISSIVE, "mit"),
        ("ISC", PERMISSIVE, "isc"),
        (
            "Apache-2.0",
            PERMISSIVE,
            f"apache (?:software )?(?:license )?{version_prefix}2",
        ),
        ("BSD-2-Clause", PERMISSIVE, "bsd 2 clause|2 clause bsd|simplified bsd"),
        ("BSD-3-Clause", PERMISSIVE, "bsd 3 clause|3 clause bsd|new bsd"),
        ("MPL-2.0", COPYLEFT, f"(?:mozilla public license|mpl) {version_prefix}2"),
        ("CC0-1.0", PUBLIC_DOMAIN, "cc0|creative commons (?:zero|cc0)"),
        ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ]
    gnu = {
        "GPL": ("", "2.0 3.0"),
        "LGPL": ("lesser ", "2.1 3.0"),
        "AGPL": ("affero ", "3.0"),
    }
    or_later = "(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later"
    for family, (qualifier, versions) in gnu.items():
        for version in versions.split():
            pattern = f"(?:gnu )?(?:{qualifier}general public license|{family.lower()}) ?" f"(?:as published by the free software foundation )?(?:either )?{version_prefix}" + version.removesuffix(
                ".0"
            ).replace(
                ".", " "
            )
            notices.append(
                (f"{family}-{version}-only", COPYLEFT, f"{pattern}(?!{or_later})")
            )
            notices.append(
                (f"{family}-{version}-or-later", COPYLEFT, pattern + or_later)
            )
    cc_terms = {
        "BY": "attribution",
        "NC": "non ?commercial",
        "ND": r"no ?deriv\w+",
        "SA": "share ?alike",
    }
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        category = {"BY": PERMISSIVE, "BY-SA": COPYLEFT}.get(variant, RESTRICTED)
        terms = " ".join(
            f"(?:{term.lower()}|{cc_terms[term]})" for term in variant.split("-")
        )
        for version in ("2.0", "3.0", "4.0"):
            pattern = f"(?:cc|creative commons) {terms} (?:license )?{version_prefix}{version[0]} 0"
            notices.append((f"CC-{variant}-{version}", category, pattern))
    return notices


# Sentence ID -> regex over normalised text: key phrases of license texts, then one-line notices.
KNOWN_SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use",
    "bsd_endorsement": "be used to endorse or promote products derived",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:dedicated to|placed in(?:to)?) the public domain",
    "as_is": "provided (?:by .{1,80} )?as is",
    "reserved": "all rights reserved",
    **{
        f"under_{name}": _grant_pattern(pattern)
        for name, _, pattern in _license_notices()
    },
}
_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", PERMISSIVE, ("mit_grant", "as_is")),
    LicenseRule("ISC", PERMISSIVE, ("isc_grant", "as_is")),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unlicense_grant",)),
    *(
        LicenseRule(name, category, (f"under_{name}",))
        for name, category, _ in _license_notices()
    ),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, ("dedication",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", RESERVED, ("reserved",)),
)


def normalise(sentence: Column) -> Column:
    """Lowercase, collapse non-alphanumeric runs to one space, and respell "licence" "license"."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]++", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def sentence_ids(text: Column, known: Mapping[str, str] = KNOWN_SENTENCES) -> Column:
    """Return known sentence IDs in order of appearance; a run-on sentence may match several."""

    def match_sentence(sentence: Column) -> Column:
        starts = [
            F.regexp_instr(sentence, F.lit(rf"\b(?:{regex})\b"))
            for regex in known.values()
        ]
        matches = F.zip_with(
            F.array(*starts),
            F.lit(list(known)),
            lambda pos, name: F.when(
                pos > 0, F.struct(pos.alias("at"), name.alias("id"))
            ),
        )
        return F.sort_array(F.array_compact(matches))["id"]

    legal_sentences = F.filter(
        F.split(text, SENTENCE_BREAK_PATTERN),
        lambda sentence: sentence.rlike(LEGAL_KEYWORD_PATTERN),
    )
    ids = F.flatten(
        F.transform(F.transform(legal_sentences, normalise), match_sentence)
    )
    return F.when(text.rlike(LEGAL_KEYWORD_PATTERN), ids).otherwise(F.array())


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    def rewrite(acc: Column, rule: Column) -> Column:
        return F.replace(acc, rule[0], rule[1])

    rewrites = F.lit(
        [[f"<{'><'.join(rule.sentences)}>", f"[{rule.license}]"] for rule in rules]
    )
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    licenses = F.regexp_extract_all(
        F.aggregate(rewrites, sequence, rewrite), F.lit(r"\[(.+?)\]"), 1
    )
    return F.when(F.size(ids) > 0, F.array_distinct(licenses)).otherwise(F.array())


def scan_licenses(
    docs: DataFrame,
    known: Mapping[str, str] = KNOWN_SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan the full ``text`` and add ``license_sentences``, ``licenses`` and ``license_category``.

    Licenses are deduplicated and listed in order of appearance. If several rules match a sentence,
    the earlier rule takes precedence. The category is the first entry of ``CATEGORIES`` among the
    detected licenses. If none is detected, it is ``unknown`` when the text mentions a license and
    ``none`` otherwise, including for null or empty text. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output.
    """
    text = null_to_empty("text")

    def build_result(ids: Column, licenses: Column) -> Column:
        categories = [
            F.when(F.arrays_overlap(licenses, F.lit(names)), category)
            for category in CATEGORIES
            if (names := [rule.license for rule in rules if rule.category == category])
        ]
        fallback = F.when(text.rlike(LICENSE_KEYWORD_PATTERN), UNKNOWN).otherwise(NONE)
        return F.struct(
            ids.alias("license_sentences"),
            licenses.alias("licenses"),
            F.coalesce(*categories, fallback).alias("license_category"),
        )

    def resolve_licenses(ids: Column) -> Column:
        return bind(
            _apply_rules(ids, rules), lambda licenses: build_result(ids, licenses)
        )

    return with_struct_fields(docs, bind(sentence_ids(text, known), resolve_licenses))
