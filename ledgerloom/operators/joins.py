"""Joins that never fan out their left side and that support Spark's skew join optimization.

A side is broadcast only after its size has been checked, here or by Spark. Otherwise both sides are shuffled, and Spark
splits any skewed partition at run time.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence

from ledgerloom.operators.salting import join_lookup

MAX_BROADCAST_LABELS = 10_000
MAX_KEY_RANGES = 16


def aggregate_for_join(
    df: DataFrame, join_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per join key, keeping the result eligible for skew join optimization.

    Spark splits a skewed partition only when both sides of the join read directly from a shuffle. A plain aggregate is
    already partitioned by its keys, so no shuffle is added. The redundant grouping column hides that partitioning, at
    the cost of one extra shuffle of the small, aggregated side.
    """
    return (
        df.groupBy(*join_keys, F.hash(*join_keys).alias("_key_hash"))
        .agg(*aggregates)
        .drop("_key_hash")
    )


def join_aggregated(
    fact_df: DataFrame,
    child_df: DataFrame,
    join_keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate `child_df` by the join keys and left-join the result to `fact_df`."""
    return join_lookup(
        fact_df, aggregate_for_join(child_df, join_keys, *aggregates), join_keys
    )


def join_aggregated_by_label(
    fact_df: DataFrame, source_df: DataFrame, join_key: str, *aggregates: Column
) -> DataFrame:
    """Like `join_aggregated`, but for a join key that usually has low cardinality, such as a region.

    Spark cannot tell in advance that the aggregate is small and would shuffle all of `fact_df` into a few partitions.
    The aggregate is therefore computed first and broadcast if small enough, falling back to a regular join otherwise.
    """
    aggregated_df = aggregate_for_join(source_df, [join_key], *aggregates)
    aggregated_df = aggregated_df.to(aggregated_df.schema.toNullable())
    arrow_table = aggregated_df.limit(MAX_BROADCAST_LABELS + 1).toArrow()
    if arrow_table.num_rows <= MAX_BROADCAST_LABELS:
        aggregated_df = broadcast(
            fact_df.sparkSession.createDataFrame(arrow_table, aggregated_df.schema)
        )
    return fact_df.join(aggregated_df, join_key, "left")


def alias_dimension(
    dimension_df: DataFrame, key: str, foreign_key: str, suffix: str
) -> DataFrame:
    """Alias a role-playing dimension for one join: rename `key` to `foreign_key` and suffix the other columns."""
    return dimension_df.toDF(
        *(
            foreign_key if name == key else name + suffix
            for name in dimension_df.columns
        )
    )


def key_range_predicate(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate of up to `MAX_KEY_RANGES` ranges that covers every integer `key` in the batch.

    Keys that increase over time are clustered by file, so the predicate lets a scan skip historical files that cannot
    match the batch, even if the batch has a few very old keys. `batch_df` is read twice.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket_width = (max_key - min_key) // (MAX_KEY_RANGES - 1) + 1
    ranges = (
        batch_df.dropna(subset=key)
        .groupBy(expr(f"`{key}` div {bucket_width}"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (col(key).between(lower, upper) for _, lower, upper in sorted(ranges))
    )


def filter_by_key_ranges(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the rows that could match `batch_df`, using `key_range_predicate`."""
    return df.filter(key_range_predicate(batch_df, key))


def count_active_intervals(
    df: DataFrame,
    day_col: str,
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add the number of intervals active on each row's day (start <= day <= end).

    Intervals are expanded into counts per calendar day, which turns a range join into a small equi-join.
    """
    interval_counts_df = (
        intervals_df.filter(col(start_col) <= col(end_col))
        .groupBy(start_col, end_col)
        .count()
    )
    active_days_df = interval_counts_df.select(
        explode(sequence(start_col, end_col)).alias(day_col), "count"
    )
    return join_aggregated(
        df, active_days_df, [day_col], F.sum("count").alias(output_col)
    ).fillna({output_col: 0})
