"""Exact quantiles for large columns, without a global sort or collecting the data.

Spark's built-in `percentile` holds every distinct value in one task. This module builds a histogram instead, then
repeatedly splits the bucket containing the target rank until that rank falls on a bucket's minimum or maximum. Each
pass is one scan with map-side aggregation and returns a bounded number of buckets regardless of row count. Integers
and heavily tied values take one pass; monetary amounts take two or three.

The input is scanned once per pass, so materialize it first if it is expensive to compute.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    when,
)

from ledgerloom.functions.numeric import (
    ColumnOrName,
    sum_columns,
    as_column,
    as_double,
    nan_to_null,
)

# The first pass covers all doubles with fewer than 100,000 log-scale buckets; later passes use equal-width sub-buckets.
BUCKETS_PER_LOG_UNIT = 64
BUCKETS_PER_SPLIT = 16_384


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket with `size` values of one column in [`low`, `high`], ranked from `first_rank`."""

    column: str
    low: float
    high: float
    first_rank: int
    size: int

    def tells(self, rank: int) -> bool:
        """Return whether the value at `rank` is known to equal `low` or `high`."""
        return self.low == self.high or rank in (
            self.first_rank,
            self.first_rank + self.size - 1,
        )

    def part_of(self, value: Column) -> Column:
        """Return the index of the equal-width sub-bucket containing `value`, or null if it is out of range."""
        sub_bucket = floor(
            (value - self.low) / float(self.high - self.low) * BUCKETS_PER_SPLIT
        )
        return when(value.between(self.low, self.high), sub_bucket)


def _count_buckets(
    df: DataFrame, bucket_specs: Sequence[tuple[Column, Column]], weight: Column
) -> list[pd.DataFrame]:
    """Compute a sorted histogram of bucket bounds and sizes for each (value, bucket index) pair, in one scan."""
    entries = array(
        *(
            struct(value.alias("value"), bucket.alias("bucket"))
            for value, bucket in bucket_specs
        )
    )
    bucket_stats = (
        df.select(
            weight.alias("weight"), posexplode(entries).alias("bucketing", "entry")
        )
        .where(col("entry.bucket").isNotNull())
        .groupBy("bucketing", "entry.bucket")
        .agg(
            F.min("entry.value").alias("low"),
            F.max("entry.value").alias("high"),
            F.sum("weight").alias("size"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    return [
        bucket_stats[bucket_stats["bucketing"] == index]
        for index in range(len(bucket_specs))
    ]


def _find_bucket_for_rank(
    rank: int, column: str, histogram: pd.DataFrame, first_rank: int = 0
) -> _Bucket:
    end_ranks = first_rank + histogram["size"].to_numpy().cumsum()
    index = end_ranks.searchsorted(rank, side="right")
    low, high, size = (
        histogram[name].iloc[index].item() for name in ("low", "high", "size")
    )
    return _Bucket(column, low, high, int(end_ranks[index]) - size, size)


def _log_bucket(value: Column) -> Column:
    value = as_double(value)
    return floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


@dataclass(frozen=True)
class SortedColumn:
    """A column's value count and its values at selected zero-based ranks, in ascending order."""

    count: int
    at_rank: dict[int, float]

    def quantile(self, probability: float | Fraction) -> float | None:
        if not self.count:
            return None
        position = _position(probability, self.count)
        lower = self.at_rank[math.floor(position)]
        upper = self.at_rank[math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )


def _position(probability: float | Fraction, count: int) -> Fraction:
    """Return a quantile's rank as an exact fraction, since a float could fall just below an integer rank."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability must lie between 0 and 1, not {probability}")
    return Fraction(str(probability)) * (count - 1)


def order_statistics(
    df: DataFrame,
    columns: Mapping[str, Column],
    get_ranks: Callable[[str, int], Iterable[int]],
    weight: ColumnOrName | None = None,
) -> dict[str, SortedColumn]:
    """Find each column's non-null values at the ranks returned by `get_ranks(name, count)`.

    The columns must be all doubles without NaN, or all integers. `weight` is an optional frequency weight.
    """
    weight = lit(1) if weight is None else as_column(weight)
    histograms = _count_buckets(
        df, [(value, _log_bucket(value)) for value in columns.values()], weight
    )
    stats = {
        name: SortedColumn(int(histogram["size"].sum()), {})
        for name, histogram in zip(columns, histograms)
    }
    buckets = {
        (name, rank): _find_bucket_for_rank(rank, name, histogram)
        for name, histogram in zip(columns, histograms)
        if stats[name].count
        for rank in get_ranks(name, stats[name].count)
    }
    while unresolved := {
        (name, rank): bucket
        for (name, rank), bucket in buckets.items()
        if not bucket.tells(rank)
    }:
        to_split = list(dict.fromkeys(unresolved.values()))
        bucket_specs = [
            (columns[bucket.column], bucket.part_of(columns[bucket.column]))
            for bucket in to_split
        ]
        in_range_df = df.where(
            coalesce(*(sub_bucket for _, sub_bucket in bucket_specs)).isNotNull()
        )
        sub_histograms = dict(
            zip(to_split, _count_buckets(in_range_df, bucket_specs, weight))
        )
        for (name, rank), bucket in unresolved.items():
            buckets[name, rank] = _find_bucket_for_rank(
                rank, name, sub_histograms[bucket], bucket.first_rank
            )
    for (name, rank), bucket in buckets.items():
        stats[name].at_rank[rank] = (
            bucket.low if rank == bucket.first_rank else bucket.high
        )
    return stats


def _quantile_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float | Fraction],
    weight: str | None = None,
) -> dict[str, SortedColumn]:
    def get_adjacent_ranks(_: str, count: int) -> set[int]:
        return {
            round_fn(_position(q, count))
            for q in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    return order_statistics(
        df,
        {name: _as_nullable_double(name) for name in columns},
        get_adjacent_ranks,
        weight,
    )


def _as_nullable_double(name: str) -> Column:
    return nan_to_null(as_double(name))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, linearly interpolated at rank q * (n - 1).

    Null and NaN are ignored. The quantiles of a column with no values are None.
    """
    stats = _quantile_order_statistics(df, columns, probabilities, weight)
    return {
        name: [column_stats.quantile(q) for q in probabilities]
        for name, column_stats in stats.items()
    }


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    return exact_quantiles(df, [column], [probability])[column][0]


def quantile_bins(
    df: DataFrame, columns: Sequence[str], key: str, n_bins: int = 5
) -> dict[str, Column]:
    """Build one expression per column that assigns each row of `df` to a quantile bin from 1 to `n_bins`.

    Bin edges are equally spaced quantiles, with the upper edge inclusive. If ties produce duplicate edges, rows are
    ranked by value and then by `key`, a unique integer, and the ranks are binned instead. Both cases differ from
    `ntile`, which splits equal values and sizes its bins differently. Null and NaN get a null bin.
    """
    probabilities = [Fraction(index, n_bins) for index in range(n_bins + 1)]
    boundary_conditions: dict[str, list[Column]] = {name: [] for name in columns}
    boundaries = []
    for name, column_stats in _quantile_order_statistics(
        df, columns, probabilities
    ).items():
        edges = [column_stats.quantile(q) for q in probabilities]
        if len(set(edges)) == len(edges):
            boundary_conditions[name] = [
                _as_nullable_double(name) > edge for edge in edges[1:-1]
            ]
        elif column_stats.count:
            last_ranks = (
                math.floor(_position(q, column_stats.count))
                for q in probabilities[1:-1]
            )
            boundaries += [
                _BinBoundary(name, rank, column_stats.at_rank[rank])
                for rank in last_ranks
            ]
    for bound, bound_key in zip(boundaries, _find_boundary_keys(df, boundaries, key)):
        value = _as_nullable_double(bound.column)
        boundary_conditions[bound.column].append(
            (value > bound.value) | ((value == bound.value) & (col(key) > bound_key))
        )
    return {
        name: when(
            _as_nullable_double(name).isNotNull(),
            1 + sum_columns(is_above.cast("int") for is_above in conditions),
        )
        for name, conditions in boundary_conditions.items()
    }


@dataclass(frozen=True)
class _BinBoundary:
    """The rank and value of the last row in a bin, with rows ordered by (column, key)."""

    column: str
    rank: int
    value: float


def _find_boundary_keys(
    df: DataFrame, boundaries: Sequence[_BinBoundary], key: str
) -> list[int]:
    """Find the key of each boundary row among the rows tied on its value, without ranking individual rows."""
    if not boundaries:
        return []
    n_smaller = df.agg(
        *(
            count_if(_as_nullable_double(bound.column) < bound.value)
            for bound in boundaries
        )
    ).first()
    tie_ranks = {
        str(i): bound.rank - n_smaller[i] for i, bound in enumerate(boundaries)
    }
    tied_keys = {
        str(i): when(_as_nullable_double(bound.column) == bound.value, col(key))
        for i, bound in enumerate(boundaries)
    }
    stats = order_statistics(df, tied_keys, lambda name, _: [tie_ranks[name]])
    return [stats[name].at_rank[rank] for name, rank in tie_ranks.items()]
