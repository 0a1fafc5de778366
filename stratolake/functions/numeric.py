"""NaN-aware aggregate and rounding expressions.

Spark orders NaN above every number, so ``max`` returns NaN when any input is
NaN and ``sum`` of only nulls is null. The lake's summaries skip NaN for
extremes and report 0 for an all-null total; these helpers encode that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_value(value: Column) -> Column:
    """Neither null nor NaN (infinities count as values)."""
    return value.isNotNull() & ~F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(value), value)


def max_skipping_nan(value: Column) -> Column:
    """Largest non-NaN value; NaN when every non-null value is NaN; null when all are null."""
    return F.coalesce(F.max(finite_or_null(value)), F.max(value))


def min_skipping_nan(value: Column) -> Column:
    """Smallest non-NaN value; NaN only when every non-null value is NaN."""
    return F.min(value)


def sum_or_zero(value: Column) -> Column:
    """Sum of non-null values, 0 when all are null; NaN propagates."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def finite_sum_or_zero(value: Column) -> Column:
    """Sum of values that are neither null nor NaN, 0 when there are none."""
    return F.coalesce(F.sum(finite_or_null(value).cast("double")), F.lit(0.0))


def finite_avg(value: Column) -> Column:
    """Mean of values that are neither null nor NaN, null when there are none."""
    return F.avg(finite_or_null(value).cast("double"))


def finite_max(value: Column) -> Column:
    return F.max(finite_or_null(value).cast("double"))


def finite_min(value: Column) -> Column:
    return F.min(finite_or_null(value).cast("double"))


def round_half_even(value: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals with ties to even; NaN stays NaN."""
    return F.bround(value, scale)


def count_where(condition: Column) -> Column:
    """Rows where the condition is true (null counts as false)."""
    return F.count(F.when(condition, F.lit(1)))
