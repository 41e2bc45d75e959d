"""Synthetic annotated sentences for training a PII detector when no real annotations exist.

All names, addresses and numbers are randomly generated; none is taken from a real person.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from curbside.llm.pii_candidates import CARD, EMAIL, IP, PHONE

ANNOTATED_SCHEMA = "text string, spans array<struct<start int, end int, kind string>>"

# (kind, formats, prefixes) tuples; a kind of None marks a hard negative. Format placeholders:
# "#" is a digit, N a nonzero digit, L a Luhn check digit, O an octet (0-255), X a hex digit,
# W a word, and T a top-level domain.
TEMPLATES = (
    (
        EMAIL,
        (
            "W [at] W [dot] T",
            "W.W(at)W.T",
            "W at W dot T",
            "W @ W.T",
            "Wé.W@W.T",
            "W.##@W.W.T",
        )
        + ("W dot W at W dot T", "W{at}W{dot}T"),
        ("", "", "email:", "contact", "write to", "Kontakt:", "correo"),
    ),
    (
        EMAIL,
        ("W at W.T", "W.W at W.T"),
        ("email", "e-mail:", "write to", "mail", "courriel :"),
    ),
    (
        None,
        ("W at W.T", "W at W.T/W", "W at W.W", "W at ##.##"),
        ("", "", "available", "look"),
    ),
    (None, ("W @ N.#.#", "W @ N.##", "W @N#.##"), ("", "version", "price")),
    (
        IP,
        (
            "O[.]O[.]O[.]O",
            "O.O.O[.]O",
            "O.O.O.O",
            "2001:XXX::XXXX:X",
            "fe80::XXX:XXXX:XXXX:XXXX",
        )
        + ("2XXX:XXXX:XXXX:XXXX:XXXX:XXX:XXXX:XXXX",),
        ("", "", "IP", "host", "login from", "client address", "serveur"),
    ),
    (
        None,
        (
            "1#:3#:4#",
            "N:##:##",
            "##:##:##:##",
            "N.#.9##.##",
            "N##.7##.###.###",
            "N:N:N",
        ),
        ("", "", "time", "version", "build", "score"),
    ),
    (
        CARD,
        (
            "4###.####.####.###L",
            "5###/####/####/###L",
            "37##.######.####L",
            "4##############L",
        )
        + ("5### #### #### ###L", "6##############L", "2##############L"),
        ("", "", "card", "Visa", "paid with", "Kreditkarte", "tarjeta"),
    ),
    (
        CARD,
        ("4### #### #### ####", "5###-####-####-####", "4###############"),
        ("card number", "Mastercard", "credit card:", "carte", "debit"),
    ),
    (
        None,
        ("N###############", "N### #### #### ####", "978##########", "16###########")
        + (
            "19## 19## 20## 20##",
            "XXa#############bXX",
            "XXXXe########cXXXX",
            "XXf##########aX",
        ),
        ("", "", "order", "tracking", "ISBN", "serial no.", "ref", "Rechnung"),
    ),
    (
        PHONE,
        (
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "+1 (N##) ###-####",
            "0N## ### ####",
        )
        + ("0N ## ## ## ##", "0N##/#######", "(0N#) #### ####", "0N.##.##.##.##"),
        (
            "",
            "",
            "call",
            "tel.",
            "phone:",
            "fax",
            "mobile",
            "Telefon",
            "tél.",
            "llame al",
        ),
    ),
    (
        PHONE,
        ("N#########", "N##-####", "N## ### ###", "N## ## ## ##", "0N#########"),
        ("call", "tel:", "phone number", "WhatsApp", "dial", "Handy", "móvil"),
    ),
    (
        None,
        (
            "20##-0N-1#",
            "1#.0N.20##",
            "0N/2#/19##",
            "0N.1#.20##",
            "19##-20##",
            "N## ### ###",
        )
        + (
            "N#########",
            "N######",
            "N#.######",
            "N####-####",
            "## ## ## ##",
            "N#.###.###",
        )
        + ("20##-0N-1# 1#:3#", "N####.## EUR", "$N######", "N## ### ### people"),
        ("", "", "", "date", "total", "population", "invoice", "pedido"),
    ),
    (
        None,
        ("N##-###-####", "0N## ### ####"),
        ("order", "part no.", "SKU", "ticket", "invoice"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate sentences with either a PII value, annotated in ``spans``, or a hard negative."""
    rng, rows = random.Random(seed), []
    for _ in range(n_examples):
        kind, formats, prefixes = rng.choice(TEMPLATES)
        before = " ".join([*_random_words(rng), *rng.choice(prefixes).split(), ""])
        value = _fill_template(rng.choice(formats), rng)
        after = rng.choice(("", ".", ",", "!")) + " ".join(["", *_random_words(rng)])
        spans = [(len(before), len(before + value), kind)] if kind else []
        rows.append((before + value + after, spans))
    return spark.createDataFrame(rows, ANNOTATED_SCHEMA)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _random_words(rng: random.Random) -> list[str]:
    return [_random_word(rng) for _ in range(rng.randint(0, 4))]


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[1:]),
        "O": lambda: str(rng.randrange(256)),
        "X": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(("com", "org", "net", "edu", "de", "fr", "es")),
    }
    value = re.sub("[#NOXWT]", lambda match: generators[match[0]](), template)
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
    )
    return value.replace("L", str(-luhn_sum % 10))
