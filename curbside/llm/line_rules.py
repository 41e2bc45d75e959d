"""Quality rules that remove bad lines, then reject documents with too much text removed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import (
    map_texts,
    sizes_to_offsets,
    mix_hashes,
    split_words,
    window_hashes,
)
from curbside.llm.expressions import WORD_PATTERN, bind, null_to_empty
from curbside.llm.frames import with_struct_fields

PUNCTUATION = "punctuation"
NAVIGATION = "navigation"
BOILERPLATE = "boilerplate"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_SIZE = 8
COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")

SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\s*+\z"""
NOISE_PATTERN = r"[!?#*$%&@^~=+<>]{2,}+"
MENU_SEPARATOR_PATTERN = r"\|| [>»›·•/] "
# Menu and button labels, matched only when they make up the entire line.
MENU_LABEL_PATTERN = (
    r"(?iU)\A\W*+(?:home|menu|search|about(?: us)?|contact(?: us)?|log ?(?:in|out)|sign (?:in|up)"
    r"|register|(?:next|previous)(?: page| post)?|back to top|read more|skip to (?:main )?content"
    r"|share(?: this)?|print|page \d+(?: of \d+)?)\W*+\z"
)
# Phrases that websites repeat on every page.
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|terms (?:of (?:use|service)|and conditions)"
    r"|cookie (?:policy|settings)|(?:uses?|accept(?: all)?) cookies|enable javascript"
    r"|javascript (?:is|must be)|subscribe to our|follow us on|powered by|lorem ipsum"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    # Lines with fewer words than this must end in terminal punctuation.
    fragment_words: int = 10
    # Maximum symbol runs ("!!", "$$$") and separators ("|") per word in a line.
    max_noise_per_word: float = 0.3
    max_separators_per_word: float = 0.2
    # Maximum length of a boilerplate line; longer lines are assumed to only mention the phrase.
    boilerplate_chars: int = 200
    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3


def first_failed_rule(line: Column, limits: QualityThresholds) -> Column:
    """Return the category of the first rule a line fails, or null. Lines without words pass."""

    def classify_line(n_words: Column) -> Column:
        n_separators, n_noise_runs = (
            F.regexp_count(line, F.lit(pattern))
            for pattern in (MENU_SEPARATOR_PATTERN, NOISE_PATTERN)
        )
        is_fragment = (n_words < limits.fragment_words) & ~line.rlike(
            SENTENCE_END_PATTERN
        )
        is_boilerplate = (F.length(line) <= limits.boilerplate_chars) & line.rlike(
            BOILERPLATE_PATTERN
        )
        return (
            F.when(n_words == 0, None)
            .when(n_separators > limits.max_separators_per_word * n_words, NAVIGATION)
            .when(line.rlike(MENU_LABEL_PATTERN), NAVIGATION)
            .when(is_boilerplate, BOILERPLATE)
            .when(
                is_fragment | (n_noise_runs > limits.max_noise_per_word * n_words),
                PUNCTUATION,
            )
        )

    return bind(F.regexp_count(line, F.lit(WORD_PATTERN)), classify_line)


def _clean_lines(lines: Column, limits: QualityThresholds) -> Column:
    def build_result(failures: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, i: failures[i].isNull())
        removed_lines = F.filter(lines, lambda _, i: failures[i].isNotNull())
        removed_chars, total_chars = (
            F.length(F.array_join(arr, "")) for arr in (removed_lines, lines)
        )
        text_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        line_results = F.transform(
            failures,
            lambda failure, i: F.struct((i + 1).alias("line"), failure.alias("fault")),
        )
        return F.struct(
            (F.size(text_lines) - F.size(F.array_distinct(text_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            F.filter(line_results, lambda entry: entry["fault"].isNotNull()).alias(
                "removed_lines"
            ),
            F.coalesce(F.try_divide(removed_chars, total_chars), F.lit(0.0)).alias(
                "lost_share"
            ),
            F.array_join(valid_lines, "\n").alias("clean_text"),
        )

    return bind(
        F.transform(lines, lambda line: first_failed_rule(line, limits)), build_result
    )


def _count_words(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, f"[{SYMBOLS}]"
    ).to_numpy()
    n_words = np.diff(words.offsets)

    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    # Salt each word hash with its text index so that n-grams only match within the same text.
    word_hashes = mix_hashes(
        text_indices << np.uint64(32) | words.codes.astype(np.uint64)
    )
    ngram_hashes = window_hashes(word_hashes, REPEAT_WINDOW_SIZE)
    repeat_starts = np.flatnonzero(pd.Index(ngram_hashes).duplicated(keep=False))
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW_SIZE):
        is_repeated[repeat_starts + offset] = True
    n_repeat_words = np.diff(sizes_to_offsets(is_repeated)[words.offsets])
    counts = [
        n_words,
        words.total(word_lengths),
        words.total(symbol_counts),
        n_repeat_words,
    ]
    return pa.StructArray.from_arrays(counts, COUNT_FIELDS)


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the cleaned ``text``, the removed lines, quality metrics and pass/fail flags.

    ``clean_text`` excludes the ``removed_lines``, which are listed by line number and failed rule.
    ``lost_share`` is the fraction of characters removed. ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in
    repeated 8-grams) are computed on the original text. ``base_failed`` flags too few words or too
    much repetition. ``kept`` is true unless ``base_failed`` is set or ``lost_share`` is too high.

    Null text is treated as empty: its counts are zero and it is rejected. A value equal to its
    threshold passes. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output.
    """
    counts_df = with_struct_fields(
        docs,
        map_texts(
            F.col("text"),
            _count_words,
            ", ".join(f"{name} long" for name in COUNT_FIELDS),
        ),
    )
    lines = F.split(null_to_empty("text"), "\n")
    cleaned_df = with_struct_fields(
        counts_df, bind(lines, lambda lines: _clean_lines(lines, limits))
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    is_kept = ~base_failed & (F.col("lost_share") <= limits.max_lost_share)
    return cleaned_df.withColumns({"base_failed": base_failed, "kept": is_kept})
