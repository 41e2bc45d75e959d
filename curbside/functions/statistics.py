"""Correlation, p-value and linear regression expressions. Undefined results are null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(value: Column, other: Column) -> Column:
    """Check whether ``value`` varies across the rows where ``other`` is not null.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    paired_value = F.when(other.isNotNull(), value)
    return F.min(paired_value) < F.max(paired_value)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r as an aggregate over non-null pairs; null if either input is constant."""
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    is_collinear = F.abs(r) > 1 - 1e-15
    return F.when(
        _has_variance(x, y) & _has_variance(y, x),
        F.when(is_collinear, F.signum(r)).otherwise(r),
    )


def least_squares(x: Column, y: Column) -> tuple[Column, Column]:
    """Return OLS slope and intercept aggregates for ``y`` on ``x``; null if ``x`` is constant."""
    is_defined = _has_variance(x, y)
    return F.when(is_defined, F.regr_slope(y, x)), F.when(
        is_defined, F.regr_intercept(y, x)
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided Student's t p-value of a correlation over ``n`` pairs.

    Evaluates the regularized incomplete beta function I(1 - r^2; (n - 2) / 2, 1 / 2). Small
    p-values are summed directly from positive terms to preserve precision. Large ones use the
    complement, whose series converges faster in that range.
    """
    dof = n - 2
    half_dof, half = dof / 2, F.lit(0.5)
    r_squared = r * r
    unexplained_ratio = (1 - r) * (1 + r)
    beta = F.aggregate(
        F.sequence(dof, F.lit(1), F.lit(-2)),
        F.when(dof % 2 == 1, math.pi).otherwise(2.0),
        lambda acc, d: F.when(d > 2, acc * (d - 2) / (d - 1)).otherwise(acc),
    )

    def incomplete_beta(x: Column, a: Column) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            term = acc[0] * x * (half_dof + half + k) / (a + 1 + k)
            return F.array(term, acc[1] + term)

        term_indices = F.sequence(F.lit(0), dof * 5 + 200)
        series_sum = F.aggregate(
            term_indices, F.array(F.lit(1.0), F.lit(1.0)), add_term
        )[1]
        return F.pow(unexplained_ratio, half_dof) * F.abs(r) / (a * beta) * series_sum

    use_complement = (r_squared < 0.5) & (r_squared * dof < unexplained_ratio * 9)
    p_value = F.when(use_complement, 1 - incomplete_beta(r_squared, half)).otherwise(
        incomplete_beta(unexplained_ratio, half_dof)
    )
    return F.when((n >= 3) & r.isNotNull(), p_value)
