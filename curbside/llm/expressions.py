"""Array and text expressions whose cost stays near-linear on very long rows."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Four bytes per code point allows random access without scanning the text.
FIXED_WIDTH_ENCODING = "UTF-32"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan (by default a cumulative sum) in O(log n) array passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(F.get(acc, index - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return bind(values, scan)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span, with offsets in code points."""
    # Prepend a space so the decoder does not strip a byte order mark at the start of a substring.
    space_prefix = F.encode(F.lit(" "), FIXED_WIDTH_ENCODING)

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substring(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.substr(
            F.decode(F.concat(space_prefix, span_bytes), FIXED_WIDTH_ENCODING), F.lit(2)
        )

    return bind(
        F.encode(text, FIXED_WIDTH_ENCODING),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Hash the document ID to a deterministic fold in ``[0, n_folds)`` for holdout splits."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % n_folds
