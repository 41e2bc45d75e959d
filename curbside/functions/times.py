"""Wall-clock (``TIMESTAMP_NTZ``) expressions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.values import any_of


def parse_timestamp(text: Column, separators: str = " T") -> Column:
    """Parse a ``YYYY-MM-DD hh:mm:ss[.ffffff]`` timestamp; null if it is invalid.

    ``separators`` lists the characters allowed between the date and the time.
    """
    pattern = rf"\A\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(\.\d+)?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in fractional seconds.

    Avoids ``timestamp_diff``, which shifts timestamps that fall in a daylight-saving gap
    of the session time zone.
    """
    return (end - start).cast("decimal(18, 6)").cast("double")


def start_of_year(year: int) -> Column:
    """Return midnight on 1 January of ``year`` as a timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")


def in_years(timestamp: Column, years: Iterable[int]) -> Column:
    """Check whether a timestamp is in any of the years, using ranges for predicate pushdown."""
    years = set(years)
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year for year in years if year + 1 not in years)
    return any_of(
        (timestamp >= start_of_year(start_year))
        & (timestamp < start_of_year(end_year + 1))
        for start_year, end_year in zip(start_years, end_years)
    )


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return ((timestamp - start_of_year(1970)).cast("decimal(18, 6)") * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 to a timestamp; the inverse of :func:`to_micros`."""
    return start_of_year(1970) + F.expr("INTERVAL '0.000001' SECOND") * micros
