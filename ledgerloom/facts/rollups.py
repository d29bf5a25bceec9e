"""Order line aggregations by order, by product, and by store and day.

Aggregate before joining wherever possible. Partial aggregation runs map-side, and a skewed product or order key is
reduced to a single row before the join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from ledgerloom.facts.lines import (
    net_lines,
    order_lines,
    with_order,
    with_product,
    with_revenue,
)
from ledgerloom.functions.numeric import sum_or_zero
from ledgerloom.operators.series import Series
from ledgerloom.session import get_initial_shuffle_partitions
from ledgerloom.sources.catalog import Catalog

Join = Callable[[DataFrame, Catalog], DataFrame]

STORE_DAY = ["store_id", "order_date"]
SALES_SERIES = Series(("store_id",), "order_date")
LEDGER_SERIES = Series(("store_id",), "ledger_date")

_ADDITIVE_COLUMNS = (
    "quantity",
    "discount_amount",
    "line_revenue",
    "refund_amount",
    "net_revenue",
    "line_cogs",
    "gross_profit",
)


def _line_sums(lines_df: DataFrame) -> list[Column]:
    """Return expressions that count lines and sum each available additive column, preserving its name."""
    return [
        count("*").alias("n_lines"),
        F.sum("has_promo").alias("promo_lines"),
        *(
            F.sum(name).alias(name)
            for name in _ADDITIVE_COLUMNS
            if name in lines_df.columns
        ),
    ]


def aggregate_by_keys(lines_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate order lines by the given keys."""
    return lines_df.groupBy(*keys).agg(*_line_sums(lines_df))


def aggregate_by_order(lines_df: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate lines by order, keeping the given order attributes."""
    return aggregate_by_keys(lines_df, "order_id", *attributes)


def aggregate_by_product(lines_df: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate net lines by product and `attributes`, including counts of distinct orders and refunded lines.

    The distinct count runs separately; in one aggregation, Spark would buffer and shuffle every sum per product and
    order. The order-product pairs are repartitioned first so no task holds all pairs of a Parquet row group at once.
    """
    keys = ("product_id", *attributes)
    totals_df = lines_df.groupBy(*keys).agg(
        *_line_sums(lines_df), count_if("is_returned").alias("refunded_lines")
    )
    pairs_df = lines_df.select("order_id", *keys).repartition(
        get_initial_shuffle_partitions(lines_df.sparkSession), "order_id", "product_id"
    )
    order_counts_df = pairs_df.groupBy(*keys).agg(
        count_distinct("order_id").alias("n_orders")
    )
    # Wrap the keys in a struct for a null-safe join: null struct fields compare as equal.
    join_key = struct(*keys).alias("_group")
    joined_df = totals_df.select("*", join_key).join(
        order_counts_df.select(join_key, "n_orders"), "_group", "left"
    )
    return joined_df.select(
        *totals_df.drop("refunded_lines").columns, "n_orders", "refunded_lines"
    )


def reaggregate(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up line aggregates, such as the output of `aggregate_by_order`, by the given keys."""
    measures = (
        name
        for name in ("n_lines", "promo_lines", *_ADDITIVE_COLUMNS)
        if name in totals_df.columns
    )
    return totals_df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def order_facts(tables: Catalog, *joins: Join) -> DataFrame:
    """Return net totals and attributes for each order with lines, enriched by `joins`. Includes unmatched orders."""
    orders_df = with_order(aggregate_by_order(net_lines(tables)), tables)
    for join in joins:
        orders_df = join(orders_df, tables)
    return orders_df


def product_facts(tables: Catalog, *attributes: str) -> DataFrame:
    """Return net totals, cost and product details by sold product and `attributes`. Includes unmatched products."""
    return with_product(aggregate_by_product(net_lines(tables), *attributes), tables)


def exclude_cancelled_orders(orders_df: DataFrame) -> DataFrame:
    """Filter out orders whose status is exactly "cancelled". Orders with a null status are kept."""
    return orders_df.filter(~col("order_status").eqNullSafe("cancelled"))


def aggregate_sales_by_day(
    order_totals_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Aggregate order totals, including cost, by store and order date. Each input row counts as `n_orders` orders."""
    return (
        order_totals_df.join(exclude_cancelled_orders(orders_df), "order_id")
        .groupBy(*STORE_DAY)
        .agg(
            F.sum("line_revenue").alias("daily_revenue"),
            sum_or_zero("line_cogs").alias("daily_cogs"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("n_orders").alias("total_orders"),
            F.sum("promo_lines").alias("promo_lines"),
        )
    )


def daily_sales(tables: Catalog) -> DataFrame:
    """Return revenue, cost, units, orders and promo lines per store and day with sales. Refunds are not subtracted."""
    order_totals_df = aggregate_by_order(
        with_product(order_lines(tables), tables)
    ).withColumn("n_orders", lit(1))
    return aggregate_sales_by_day(order_totals_df, tables["shop_orders"])


def aggregate_revenue_by_day(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by store and order date, for non-cancelled orders that have lines."""
    return (
        aggregate_by_order(lines_df)
        .join(exclude_cancelled_orders(orders_df), "order_id")
        .groupBy(*STORE_DAY)
        .agg(
            F.sum("line_revenue").alias("daily_revenue"),
            count("*").alias("total_orders"),
        )
    )


def daily_revenue(tables: Catalog) -> DataFrame:
    """Compute the same revenue and order count as `daily_sales` without joining to products."""
    return aggregate_revenue_by_day(
        with_revenue(tables["order_items"]), tables["shop_orders"]
    )
