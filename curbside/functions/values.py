"""Safe casts and numeric helper expressions. Invalid values become null instead of raising."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return F.nanvl(value, F.lit(None))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_exact_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast a double to an integer losslessly: 12.0 becomes 12, while 12.5 and NaN become null."""
    return F.when(value == F.rint(value), value.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse decimal text as a double. Unlike a cast, ``NaN``, ``inf`` and ``1d`` become null."""
    return F.when(text.rlike(rf"\A\s*{DECIMAL_NUMBER}\s*\z"), text.try_cast("double"))


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    clipped = value
    if lower is not None:
        clipped = F.when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = F.when(value > upper, upper).otherwise(clipped)
    return clipped


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping; null if missing. Literal keys are constant-folded."""
    return F.coalesce(
        *(F.when(key == code, F.lit(value)) for code, value in mapping.items())
    )
