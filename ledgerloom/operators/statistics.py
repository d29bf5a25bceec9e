"""Table-level descriptive statistics."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    covar_pop,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    percentile,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerloom.functions.money import amount_ratio
from ledgerloom.functions.numeric import (
    sum_columns,
    as_double,
    double_literal,
    nan_to_null,
    percent,
    positive_or,
    ratio,
    sum_or_zero,
)
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.operators.rows import stack
from ledgerloom.operators.summaries import window_aggregate, value_where

QUARTILES = (0.25, 0.5, 0.75)


def describe(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles.

    `weight` is an optional frequency weight column. The input is scanned several times.
    """
    quartiles = exact_quantiles(df, columns, QUARTILES, weight)
    row_weight = lit(1) if weight is None else col(weight)

    def build_column_stats(name: str) -> dict[str, object]:
        value = nan_to_null(as_double(name))
        # Subtract the median to keep the sums small and avoid catastrophic cancellation in the variance.
        median = quartiles[name][1] or 0.0
        deviation = value - median
        n_values = sum_or_zero(when(value.isNotNull(), row_weight))
        mean_deviation = ratio(F.sum(deviation * row_weight), n_values)
        sum_of_squares = (
            F.sum(deviation * deviation * row_weight)
            - n_values * mean_deviation * mean_deviation
        )
        return {
            "measure": name,
            "n_values": n_values,
            "mean_value": mean_deviation + median,
            "std_value": sqrt(ratio(sum_of_squares, positive_or(n_values - 1, None))),
            "min_value": F.min(value),
            **{
                label: double_literal(q)
                for label, q in zip(("p25", "p50", "p75"), quartiles[name])
            },
            "max_value": F.max(value),
        }

    return df.select(stack(build_column_stats(name) for name in columns))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns in one scan, using rows where both are non-null.

    The result is null with fewer than two rows or a constant column, where Spark's `corr` would raise an error.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    nullable_columns = {field.name for field in df.schema if field.nullable}
    # Pairs that require the same non-null columns share a row subset (scope) and its means and standard deviations.
    required_columns = {
        pair: tuple(sorted(nullable_columns.intersection(pair))) for pair in pairs
    }
    scopes = list(dict.fromkeys(required_columns.values()))
    scope_ids = (
        when(
            sum_columns(isnull(name).cast("int") for name in scope_columns) == 0,
            scope_id,
        )
        for scope_id, scope_columns in enumerate(scopes)
    )
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name)) for name in columns
    }

    def compute_correlation(a: str, b: str) -> Column:
        return try_divide(
            stddevs[a] * stddevs[b] if a == b else covar_pop(a, b),
            stddevs[a] * stddevs[b],
        )

    scope_stats_df = (
        df.select(*columns, explode(array(*scope_ids)).alias("_scope"))
        .filter(isnotnull("_scope"))
        .groupBy("_scope")
        .agg(
            count("*").alias("n_rows"),
            array(*(compute_correlation(*pair) for pair in pairs)).alias(
                "correlations"
            ),
        )
    )
    cells = {}
    for index, (a, b) in enumerate(pairs):
        in_scope = col("_scope") == scopes.index(required_columns[a, b])
        cells[a, b] = cells[b, a] = {
            "n_pairs": zeroifnull(value_where(in_scope, "n_rows")),
            "correlation": value_where(in_scope, get("correlations", index)),
        }
    return scope_stats_df.select(
        stack(
            {"measure_a": a, "measure_b": b, **cell} for (a, b), cell in cells.items()
        )
    )


def value_counts(
    df: DataFrame, columns: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Compute the frequency (`n_rows`) of each non-null `value` in the given string columns, in one scan."""
    values = stack(
        {"column_name": name, "value": value} for name, value in columns.items()
    )
    return (
        df.select(values, (lit(1) if weight is None else col(weight)).alias("n_rows"))
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def with_modes(counts_df: DataFrame) -> DataFrame:
    """Add each value's share, its column's cardinality and a mode flag to the output of `value_counts`.

    Ties for the mode go to the lowest value. Cardinality is unbounded, so the totals (one row per profiled column)
    are broadcast-joined instead of computed in a window. `counts_df` is read twice.
    """
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("all_rows"),
        count("*").alias("n_distinct"),
        F.min(struct((-col("n_rows")).alias("rarity"), "value"))["value"].alias("mode"),
    )
    return counts_df.join(broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        percent("n_rows", "all_rows").alias("share_pct"),
        "n_distinct",
        (col("value") == col("mode")).alias("is_mode"),
    )


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram of a decimal or integer column from its min to its max, including empty bins.

    Bins include their lower edge, and the last also its upper edge. Comparisons are exact. Empty input yields no bins.
    """
    value = col(column)
    data_type = df.schema[column].dataType
    bounds = df.agg(F.min(value), F.max(value)).first()
    low, high = (lit(bound).cast(data_type) for bound in bounds)
    bin_index = call_function("div", (value - low) * n_bins, high - low)
    bin_no = when(value == high, n_bins).otherwise(bin_index + 1).cast("int")
    counts_df = df.groupBy(bin_no.alias("bin_no")).agg(count("*").alias("n_rows"))

    def compute_edge(index: Column) -> Column:
        return amount_ratio(low * n_bins + (high - low) * index, lit(n_bins))

    last_bin = 0 if bounds[0] is None else n_bins
    bins_df = df.sparkSession.range(1, last_bin + 1, 1, 1).select(
        col("id").cast("int").alias("bin_no")
    )
    return bins_df.join(counts_df, "bin_no", "left").select(
        "bin_no",
        compute_edge(col("bin_no") - 1).alias("lower_edge"),
        compute_edge(col("bin_no")).alias("upper_edge"),
        zeroifnull("n_rows").alias("n_rows"),
    )


def box_statistics(df: DataFrame, group_key: str, column: str) -> DataFrame:
    """Compute each group's count, exact quartiles and whiskers (extremes within 1.5 IQR), plus the overall median.

    The calculation uses value frequencies, so `column` must have low cardinality, such as days within a range.
    """
    value = col(column)
    frequencies_df = df.groupBy(group_key, column).agg(count("*").alias("n_rows"))
    quartiles = window_aggregate(
        percentile(value, list(QUARTILES), col("n_rows")), [group_key]
    )
    quartiles_df = frequencies_df.withColumns(
        {
            **{
                name: quartiles[index]
                for index, name in enumerate(("q1", "median", "q3"))
            },
            "overall_median": window_aggregate(percentile(value, 0.5, col("n_rows"))),
        }
    )
    max_whisker_length = 1.5 * (col("q3") - col("q1"))
    return quartiles_df.groupBy(group_key, "q1", "median", "q3", "overall_median").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min(when(value >= col("q1") - max_whisker_length, value)).alias(
            "whisker_low"
        ),
        F.max(when(value <= col("q3") + max_whisker_length, value)).alias(
            "whisker_high"
        ),
    )
