"""Percent-of-total, ranking and top-k helpers for summary tables.

A summary has one row per dimension value (such as a region, category or month), so its size does not grow with data
volume. These helpers process it in a single window, which avoids rescanning the underlying fact table. For tables
with a row per customer, order or product, use `operators.ordering` and `operators.quantiles`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    isnotnull,
    row_number,
    when,
)

from ledgerloom.functions.numeric import ColumnOrName, as_column, percent


def window_aggregate(aggregate: Column, within: Sequence[str] = ()) -> Column:
    """Aggregate over a window partitioned by `within`, or over the whole summary by default."""
    return aggregate.over(Window.partitionBy(*within))


def share_pct(measure: str, within: Sequence[str] = ()) -> Column:
    """Return each row's percentage of the total, or null if the total is zero."""
    return percent(measure, window_aggregate(F.sum(measure), within))


def rank_by(*order_by: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Assign unique ranks starting at 1. End `order_by` with a label column to break ties deterministically."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def is_highest(
    measure: ColumnOrName, *tiebreakers: ColumnOrName, within: Sequence[str] = ()
) -> Column:
    """Flag the single row with the highest non-null measure, breaking ties by `tiebreakers`."""
    return (
        rank_by(desc_nulls_last(measure), *tiebreakers, within=within) == 1
    ) & isnotnull(measure)


def is_lowest(
    measure: ColumnOrName, *tiebreakers: ColumnOrName, within: Sequence[str] = ()
) -> Column:
    """Flag the single row with the lowest non-null measure, breaking ties by `tiebreakers`."""
    return (
        rank_by(asc_nulls_last(measure), *tiebreakers, within=within) == 1
    ) & isnotnull(measure)


def value_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Build an aggregate that returns `value` from the single row matching `condition`, or null if none matches."""
    return F.max(when(as_column(condition), as_column(value)))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Scales to any table size, as each task emits only its local top `k`."""
    return df.orderBy(*order_by).limit(k).withColumn(rank_column, rank_by(*order_by))
