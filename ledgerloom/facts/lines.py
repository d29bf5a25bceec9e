"""Monetary columns and enrichment joins for order lines.

The `with_*` joins are left joins that preserve the row count and use the master table's column names. Analyses should
join only the dimensions they need, preferably after aggregating the lines (see `facts.rollups`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, isnotnull, lit, zeroifnull

from ledgerloom.functions import money
from ledgerloom.functions.labels import null_outside_domain
from ledgerloom.operators.joins import alias_dimension, join_aggregated
from ledgerloom.operators.salting import join_lookup
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.schemas import AGE_GROUPS


def salt_items_if_skewed(tables: Catalog) -> DataFrame:
    """Return raw order lines, salted for downstream joins if `order_id` or `product_id` is skewed."""
    return tables.salted("order_items", "order_id", "product_id")


def order_lines(tables: Catalog) -> DataFrame:
    """Return all order lines, including duplicates, with revenue added and skewed join keys salted.

    When aggregating before any join, use `with_revenue` directly to avoid the skew detection scan.
    """
    return with_revenue(salt_items_if_skewed(tables))


def net_lines(tables: Catalog) -> DataFrame:
    """Return order lines net of refunds."""
    return with_refunds(salt_items_if_skewed(tables), tables)


def with_refunds(items_df: DataFrame, tables: Catalog) -> DataFrame:
    """Add revenue, refunds and net revenue to raw order lines.

    Returns are recorded per order and product, not per line, so every line with that key gets the full total.
    """
    return_cols = ("refund_amount", "return_quantity")
    lines_df = join_aggregated(
        items_df,
        tables["product_returns"],
        ["order_id", "product_id"],
        *(F.sum(name).alias(name) for name in return_cols),
    )
    refund = zeroifnull("refund_amount")
    return with_revenue(lines_df).withColumns(
        {
            **{name: zeroifnull(name) for name in return_cols},
            "net_revenue": greatest(col("line_revenue") - refund, lit(0)),
            "is_returned": refund > 0,
        }
    )


def with_revenue(items_df: DataFrame) -> DataFrame:
    """Add `line_revenue` and `has_promo` to raw order lines, and fill null discounts with 0."""
    return items_df.withColumns(
        {
            "discount_amount": zeroifnull("discount_amount"),
            "line_revenue": money.line_revenue(),
            "has_promo": isnotnull("promo_id").cast("int"),
        }
    )


def with_profit(df: DataFrame) -> DataFrame:
    """Add cost and profit to order lines or their aggregates. Requires the product's unit cost."""
    gross_profit = col("line_revenue") - money.line_cogs()
    profit_exprs = {"line_cogs": money.line_cogs(), "gross_profit": gross_profit}
    if "refund_amount" in df.columns:
        profit_exprs["net_profit"] = gross_profit - col("refund_amount")
    return df.withColumns(profit_exprs)


def with_product(df: DataFrame, tables: Catalog) -> DataFrame:
    """Add product attributes, cost and profit to order lines or to aggregates that include `product_id`."""
    return with_profit(join_lookup(df, tables["products"], ["product_id"]))


def with_promotion(df: DataFrame, tables: Catalog) -> DataFrame:
    """Add primary promotion attributes with a `_p1` suffix; null if `promo_id` is null or unmatched."""
    return df.join(
        alias_dimension(tables["promotions"], "promo_id", "promo_id", "_p1"),
        "promo_id",
        "left",
    )


def with_order(df: DataFrame, tables: Catalog) -> DataFrame:
    """Add the order's store, date, customer, zip, status and payment; all null if `order_id` is unmatched."""
    return join_lookup(df, tables["shop_orders"], ["order_id"])


def with_place(df: DataFrame, tables: Catalog) -> DataFrame:
    """Add city, region and district by `zip`, removing duplicate lookup rows before the join."""
    return df.join(tables["zip_areas"].distinct(), "zip", "left")


def with_customer(df: DataFrame, tables: Catalog) -> DataFrame:
    """Add customer attributes, setting age groups outside `AGE_GROUPS` to null."""
    customers_df = (
        tables["shop_customers"]
        .withColumnsRenamed({"zip": "customer_zip", "city": "customer_city"})
        .withColumn("age_group", null_outside_domain("age_group", AGE_GROUPS))
    )
    return join_lookup(df, customers_df, ["customer_id"])


def shipments(tables: Catalog) -> DataFrame:
    """Return one row per shipped order with `days_to_deliver`, which is null if either date is missing."""
    return (
        tables["shipments"]
        .distinct()
        .withColumn("days_to_deliver", datediff("delivery_date", "ship_date"))
    )
