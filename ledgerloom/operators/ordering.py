"""Global row numbers and running totals for large tables, without moving all rows into a single window partition.

The table is range-partitioned and sorted, each partition is processed by its own task, and the totals of preceding
partitions are added as offsets. The sorted table is checkpointed, so losing an executor cannot change the partition
boundaries between those two steps. The offsets are broadcast: they have one row per shuffle partition, regardless of
table size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from ledgerloom.functions.numeric import ColumnOrName, sum_or_zero
from ledgerloom.sources.storage import materialize


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort and materialize `df`, adding `_range` (ordered partition ID) and `_slot` (consecutive within a partition)."""
    id_cols = {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def _preceding_ranges_window():
    return Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. `order_by` should end in a unique key for deterministic results."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes_df = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_slot").alias("first_slot")
    )
    offset = (
        zeroifnull(F.sum("size").over(_preceding_ranges_window()))
        - col("first_slot")
        + 1
    )
    offsets_df = partition_sizes_df.select("_range", offset.alias("_shift"))
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_exprs: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running totals that include the current row. `sum_exprs` maps output column names to expressions to sum."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_totals_df = sorted_df.groupBy("_range").agg(
        *(sum_or_zero(expr).alias(name) for name, expr in sum_exprs.items())
    )
    offsets_df = partition_totals_df.select(
        "_range",
        *(
            zeroifnull(F.sum(name).over(_preceding_ranges_window())).alias(
                f"_before_{name}"
            )
            for name in sum_exprs
        ),
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            col(f"_before_{name}") + zeroifnull(F.sum(expr).over(cumulative_window))
        ).alias(name)
        for name, expr in sum_exprs.items()
    )
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, *running_totals
    )
