"""Arithmetic helpers that return null instead of raising an error when a result is undefined."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def double_literal(value: float | None) -> Column:
    """Build a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(as_double(numerator), as_double(denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute 100 * part / total, multiplying first so that equal integer ratios compare as equal."""
    return ratio(as_double(part) * 100, total)


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    return percent(as_column(new) - as_column(old), old)


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp the value to a range, preserving nulls. `greatest` and `least` alone would replace them with the bound."""
    clamped = value = as_column(value)
    if low is not None:
        clamped = greatest(clamped, lit(low))
    if high is not None:
        clamped = least(clamped, lit(high))
    return when(value.isNotNull(), clamped)


def positive_or(value: ColumnOrName, fallback: float | None) -> Column:
    """Return the value if it is positive, otherwise `fallback`."""
    value = as_column(value)
    return when(value > 0, value).otherwise(fallback)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number and propagate it through sums."""
    return nanvl(value, double_literal(None))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if none are given."""
    return reduce(operator.add, columns, lit(0))
