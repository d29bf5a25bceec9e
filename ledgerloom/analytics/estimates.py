"""Single-pass approximate aggregations using fixed-size sketches, for when exact results do not justify extra scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    year,
)

from ledgerloom.analytics import rfm
from ledgerloom.functions.labels import fill_unknown
from ledgerloom.functions.numeric import as_double
from ledgerloom.operators.rows import stack

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_COUNT_PRECISION = 14


def estimate_line_revenue_quantiles(
    lines: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate line revenue percentiles per category and year."""
    quantiles = approx_percentile(
        as_double("line_revenue"), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        lines.filter(isnotnull("order_date"))
        .groupBy(fill_unknown("category"), year("order_date").alias("year_no"))
        .agg(
            count("*").alias("n_lines"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def estimate_customers_by_region(orders_with_location: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per region and year, with totals labelled "All".

    Totals merge the per-group HyperLogLog sketches, so a customer active in several groups is counted once.
    """
    sketches = (
        orders_with_location.filter(isnotnull("customer_id"))
        .groupBy(fill_unknown("region"), year("order_date").alias("year_no"))
        .agg(
            count("*").alias("n_orders"),
            hll_sketch_agg("customer_id", DISTINCT_COUNT_PRECISION).alias("sketch"),
        )
    )
    totals = sketches.cube("region", "year_no").agg(
        F.sum("n_orders").alias("n_orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )
    return totals.select(
        coalesce("region", lit("All")).alias("region"),
        coalesce(col("year_no").cast("string"), lit("All")).alias("year_label"),
        "n_orders",
        "approx_customers",
    )


def estimate_rfm_edges(
    orders: DataFrame, percentiles: tuple[int, ...] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate quintile bin edges for each measure in `rfm_measures`.

    Recency is the snapshot day minus the last order day, so the snapshot day is added afterwards to avoid a second scan.
    """

    def estimate_edges(column: Column) -> list[Column]:
        quantiles = approx_percentile(
            as_double(column), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        )
        return [quantiles[i] for i in range(len(percentiles))]

    edges = {
        "recency_days": [
            F.max("last_any_day") + edge for edge in estimate_edges(-col("last_day"))
        ],
        "frequency": estimate_edges(col("frequency")),
        "monetary": estimate_edges(col("monetary")),
    }
    rows = stack(
        {"measure": measure, "pct": pct, "n_customers": count("last_day"), "edge": edge}
        for measure in edges
        for pct, edge in zip(percentiles, edges[measure])
    )
    return (
        rfm.aggregate_fulfilled_orders(orders)
        .select(rows)
        .filter(col("n_customers") > 0)
    )
