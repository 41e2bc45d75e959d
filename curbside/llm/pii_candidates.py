"""Generate candidate PII spans and extract their format and context features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.values import any_of
from curbside.llm.expressions import bind, prefix_scan

PII_KINDS = EMAIL, IP, CARD, PHONE = ("email", "ip", "card", "phone")
CHARS_BEFORE, CHARS_AFTER = 40, 16

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?@ ?| ?[\[({<] ?at ?[\])}>] ?| at )"
_DOT = r"(?:\.| ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"

# Keywords that typically precede each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    EMAIL: "e-?mail|mail|contact|write|send|reach|kontakt|schreib|courriel|écri|correo|escrib",
    IP: "ip|host|server|client|address|log(?:ged|in)|connect|adresse|serveur|servidor|direcci",
    CARD: "card|visa|master|amex|credit|debit|pa(?:y|id)|(?:kredit)?karte|carte|tarjeta",
    PHONE: "t[eé]l|phone|call|mobil|cell|fax|dial|reach|whatsapp|handy|ruf|appel|m[oó]vil|llam",
}
# Leading keywords and trailing units that suggest a match is a false positive.
NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|version|build|track|ref|ticket|part|sku|total|price|population|date"
    "|time|score|available|found|look|bestell|rechnung|commande|factur|pedido"
)
UNIT_PATTERN = (
    r"[%€$£]|(?:usd|eur|euros?|dollars?|km|kg|bytes|ms|people|units|points)\b"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def is_card_number(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10
    return F.when(_digit_count_between(12, 19)(value), checksum == 0).otherwise(False)


def is_ipv4(value: Column) -> Column:
    """Check whether the value is an IPv4 address, allowing defanged dots such as ``[.]``."""
    return value.rlike(rf"\A{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}\z")


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping regex matches that pass ``check``."""

    kind: str
    # A cheaper prefilter regex; it must match every text that ``pattern`` matches.
    hint: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    # Whether matches are well-formed values that skip model scoring.
    is_certain: bool = False

    def propose(self, text: Column) -> Column:
        """Return candidate spans, with offsets derived from cumulative match and gap lengths."""

        def build_spans(matches: Column, gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                return F.struct(
                    (end - F.length(matches[i])).alias("start"),
                    end.alias("end"),
                    F.lit(self.kind).alias("kind"),
                    F.lit(self.is_certain).alias("is_certain"),
                    matches[i].alias("value"),
                    F.right(gaps[i], F.lit(CHARS_BEFORE)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CHARS_AFTER)).alias("after"),
                )

            lengths = F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            spans = F.transform(prefix_scan(lengths), build_span)
            return F.filter(spans, lambda span: self.check(span["value"]))

        def build_spans_if_matched(matches: Column) -> Column:
            spans = bind(
                F.split(text, self.pattern), lambda gaps: build_spans(matches, gaps)
            )
            return F.when(F.size(matches) > 0, spans).otherwise(F.array())

        return bind(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), build_spans_if_matched
        )


# Quantifiers are possessive and matching begins only at the start of a character run. This finds
# the same matches in linear time and without recursion, regardless of run length.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        EMAIL,
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_certain=True,
    ),
    CandidateGenerator(
        EMAIL,
        rf"(?i)[@\[({{<]|t(?<= at) [\p{{L}}\p{{N}}-]++{_DOT}[\p{{L}}\p{{N}}-]",
        rf"(?i)(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++(?:{_DOT}\p{{L}}++)?{_AT}"
        rf"[\p{{L}}\p{{N}}-]++(?:{_DOT}[\p{{L}}\p{{N}}-]++)++",
    ),
    CandidateGenerator(
        IP, ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        IP, "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ipv4, is_certain=True
    ),
    CandidateGenerator(
        IP, "[0-9]", r"(?<![0-9])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        CARD, "[0-9]", r"[0-9](?:[ -]?[0-9])++", is_card_number, is_certain=True
    ),
    CandidateGenerator(
        CARD,
        "[0-9]",
        r"(?<![0-9])[0-9]{4}"
        r"(?:[0-9]{9,15}|(?:[ ./-][0-9]{4}){3}|[ ./-][0-9]{6}[ ./-][0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        PHONE,
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_between(9, 15),
        is_certain=True,
    ),
    CandidateGenerator(
        PHONE,
        "[0-9]",
        r"(?<![0-9])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        PHONE,
        "[0-9]",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?)?[0-9]{2,}+(?:[ ./-][0-9]{2,8}+){0,4}(?!\.?[0-9])",
        _digit_count_between(7, 15),
    ),
)


def candidates(
    text: Column, generators: Sequence[CandidateGenerator] = CANDIDATE_GENERATORS
) -> Column:
    """Return the candidate spans of all generators; spans from different generators may overlap."""
    return F.concat(
        *(
            F.when(
                text.rlike(hint), F.concat(*(gen.propose(text) for gen in group))
            ).otherwise(F.array())
            for hint, group in groupby(generators, lambda generator: generator.hint)
        )
    )


def features(candidate: Column) -> Column:
    """Build the feature vector used to score a candidate."""
    kind, value, before, after = (
        candidate[key] for key in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})")

    format_features = [
        *(kind == name for name in PII_KINDS),
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"[\p{L}\p{N}]++")),
        F.length(F.regexp_extract(value, "[0-9]++", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]++", 0)),
        is_card_number(value) | is_ipv4(value) | value.rlike(r"::|(?::\w++){7}"),
        value.rlike(r"(?i)[@\[({<]| dot "),
        value.rlike(r"\A[+0(]"),
        value.rlike(r"\A[3-6]"),
        value.rlike(r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})\z"),
        value.rlike(r"\A(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}\z"),
    ]
    context_features = [
        any_of(
            (kind == name) & is_preceded_by(keywords)
            for name, keywords in CONTEXT_KEYWORDS.items()
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"[\p{L}\p{N}#$€£/=_]\z"),
        after.rlike(r"\A[\p{L}\p{N}/_]"),
        after.rlike(rf"(?i)\A ?(?:{UNIT_PATTERN})"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
