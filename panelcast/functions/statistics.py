"""Statistics that return null when undefined, instead of returning NaN or raising an error."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    isnan,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

# Relative tolerance for equality: means of identical values can differ due to floating-point rounding.
_EPSILON = 1e-14


def sum_across(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, cols)


def mean_across(cols: Sequence[Column]) -> Column:
    """Return the row-wise mean of the columns, or null if any is null."""
    return sum_across(cols) / len(cols)


def std_across(cols: Sequence[Column]) -> Column:
    """Return the row-wise sample standard deviation of two or more columns, or null if any is null.

    Values are shifted by the first column to avoid losing precision on large counts.
    """
    n = len(cols)
    deltas = [col - cols[0] for col in cols[1:]]
    numerator = n * sum_across(delta**2 for delta in deltas) - sum_across(deltas) ** 2
    return sqrt(numerator / (n * (n - 1)))


def relative_change(value: Column, base: Column) -> Column:
    """Return (value - base) / base, or null if `base` is zero."""
    return try_divide(value - base, base)


def sum_or_zero(col: Column | str) -> Column:
    """Aggregate: the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def varies(col: Column) -> Column:
    """Aggregate: whether the non-null values differ by more than the floating-point tolerance."""
    return F.max(col) - F.min(col) > _EPSILON * F.max(F.abs(col))


def pair_count(y: Column, x: Column) -> Column:
    """Aggregate: the number of rows where both values are non-null."""
    return regr_count(y, x)


def _varies_in_pairs(col: Column, other_col: Column) -> Column:
    return varies(when(other_col.isNotNull(), col))


def correlation(y: Column, x: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs, or null if either variable is constant."""
    corr = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))
    return when(_varies_in_pairs(x, y) & _varies_in_pairs(y, x) & ~isnan(corr), corr)


def fit_simple_ols(y: Column, x: Column) -> tuple[Column, Column]:
    """Aggregates: slope and intercept of the OLS regression of y on x, both null if x is constant."""
    is_defined = _varies_in_pairs(x, y)
    return when(is_defined, regr_slope(y, x)), when(is_defined, regr_intercept(y, x))


def fit_two_predictor_ols(y: Column, a: Column, b: Column) -> Column:
    """Aggregate: OLS regression of y on a and b with an intercept, over rows where all three are non-null.

    Returns a struct of `intercept`, `a` and `b`, or null if there is no unique solution.
    """
    is_complete = y.isNotNull() & a.isNotNull() & b.isNotNull()
    y, a, b = (when(is_complete, col) for col in (y, a, b))
    var_a = var_pop(a)
    var_b = var_pop(b)
    cov_ab = covar_pop(a, b)
    cov_ay = covar_pop(a, y)
    cov_by = covar_pop(b, y)
    determinant = var_a * var_b - cov_ab * cov_ab
    slope_a = try_divide(var_b * cov_ay - cov_ab * cov_by, determinant)
    slope_b = try_divide(var_a * cov_by - cov_ab * cov_ay, determinant)
    intercept = avg(y) - slope_a * avg(a) - slope_b * avg(b)
    is_full_rank = (
        varies(a) & varies(b) & (determinant > 100 * _EPSILON * var_a * var_b)
    )
    return when(
        is_full_rank,
        struct(intercept.alias("intercept"), slope_a.alias("a"), slope_b.alias("b")),
    )
