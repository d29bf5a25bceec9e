"""Return and refund metrics by product, customer demographic and return reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    min_by,
    when,
    zeroifnull,
)

from ledgerloom.functions.labels import (
    domain_rank,
    first_match,
    null_outside_domain,
    fill_unknown,
)
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.functions.numeric import clip, percent, positive_or, ratio, sum_or_zero
from ledgerloom.operators.rows import stack
from ledgerloom.operators.summaries import is_highest, window_aggregate, rank_by
from ledgerloom.sources.schemas import SIZES

# A category's return rate is "medium" above this percentage of the overall rate, and "high" above the overall rate.
MEDIUM_BAND_PCT = 70


def aggregate_order_returns(lines: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate lines to one row per order with a return flag, maximum refund, revenue and primary category.

    The primary category is the first non-null category by line number. It is omitted if `lines` has no such column.

    To compute it, Spark sorts lines by the grouping columns and shuffles the orders in that sequence. Grouping by
    `attributes` first, coarsest to finest, keeps equal values adjacent and improves shuffle compression.
    """
    agg_exprs = [
        bool_or(col("return_quantity") > 0).alias("is_returned"),
        F.max("refund_amount").alias("max_refund"),
        F.sum("net_revenue").alias("net_revenue"),
        count("*").alias("n_lines"),
    ]
    if "category" in lines.columns:
        agg_exprs.append(
            min_by("category", when(isnotnull("category"), col("line_seq"))).alias(
                "category"
            )
        )
    orders = lines.groupBy(*attributes, "order_id").agg(*agg_exprs)
    return orders.select("order_id", *orders.drop("order_id").columns)


def with_total_refund(orders: DataFrame, product_returns: DataFrame) -> DataFrame:
    """Add each order's `total_refund`, which `max_refund` understates when multiple products are returned."""
    refunds = product_returns.groupBy("order_id").agg(
        F.sum("refund_amount").alias("total_refund")
    )
    return orders.join(refunds, "order_id", "left").withColumn(
        "total_refund", zeroifnull("total_refund")
    )


def _return_rate_aggregates() -> list[Column]:
    return [
        count("*").alias("n_orders"),
        count_if("is_returned").alias("n_returned"),
        percent(count_if("is_returned"), count("*")).alias("return_rate_pct"),
    ]


def summarize_returns(orders: DataFrame) -> DataFrame:
    """Summarize `aggregate_order_returns` output in one row: return rate and refund share of revenue (max 100%)."""
    refund_pct = clip(
        percent(sum_or_zero("max_refund"), sum_or_zero("net_revenue")), high=100
    )
    return cast_amounts_to_double(
        orders.agg(
            *_return_rate_aggregates(),
            sum_or_zero("max_refund").alias("refunds"),
            refund_pct.alias("refund_pct")
        )
    )


def summarize_returns_by_category(orders: DataFrame) -> DataFrame:
    """Compute return rate and refunds per primary category, banded against all orders, including uncategorized ones."""
    category_stats = orders.groupBy("category").agg(
        *_return_rate_aggregates(), F.sum("max_refund").alias("total_refund")
    )
    total_orders = window_aggregate(F.sum("n_orders"))
    total_returned = window_aggregate(F.sum("n_returned"))
    rate = col("return_rate_pct")
    overall_rate = percent(total_returned, total_orders)
    bands = {
        "high": rate > overall_rate,
        "medium": rate > ratio(total_returned * MEDIUM_BAND_PCT, total_orders),
    }
    comparison_cols = {
        "refund_share_pct": percent(
            "total_refund", positive_or(window_aggregate(F.sum("total_refund")), 1)
        ),
        "overall_rate_pct": overall_rate,
        "band": first_match(bands, "low"),
    }
    return cast_amounts_to_double(
        category_stats.withColumns(comparison_cols).filter(isnotnull("category"))
    )


def aggregate_customer_returns(orders: DataFrame, *attributes: str) -> DataFrame:
    """Count placed and returned orders per customer, keeping `attributes`. Guest orders are grouped into one row."""
    return orders.groupBy("customer_id", *attributes).agg(*_return_rate_aggregates())


def summarize_returns_by_demographic(customers: DataFrame) -> DataFrame:
    """Roll up `aggregate_customer_returns` output by gender and age group, flagging the highest return rate."""
    demographic_stats = (
        customers.groupBy(fill_unknown("gender"), fill_unknown("age_group"))
        .agg(*(F.sum(name).alias(name) for name in ("n_orders", "n_returned")))
        .withColumn("return_rate_pct", percent("n_returned", "n_orders"))
    )
    return demographic_stats.withColumn(
        "is_worst", is_highest("return_rate_pct", "gender", "age_group")
    )


def summarize_return_reasons(
    product_returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate records, units and refunds by non-null return reason, per category and overall (category "All")."""
    product_reason_totals = (
        product_returns.filter(isnotnull("return_reason"))
        .groupBy("product_id", "return_reason")
        .agg(
            count("*").alias("n_records"),
            F.sum("return_quantity").alias("units"),
            F.sum("refund_amount").alias("total_refund"),
        )
    )
    measures = ("n_records", "units", "total_refund")
    group_cols = ["is_total", "category"]
    breakdowns = stack(
        [
            {"is_total": True, "category": "All"},
            {"is_total": False, "category": col("category")},
        ]
    )
    reason_totals = (
        product_reason_totals.join(products, "product_id", "left")
        .select(breakdowns, "return_reason", *measures)
        .filter(isnotnull("category"))
        .groupBy(*group_cols, "return_reason")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    comparison_cols = {
        "refund_share_pct": percent(
            "total_refund",
            positive_or(window_aggregate(F.sum("total_refund"), group_cols), 1),
        ),
        "is_top_reason": is_highest("n_records", "return_reason", within=group_cols),
    }
    return cast_amounts_to_double(reason_totals.withColumns(comparison_cols))


def compute_line_return_rates(
    product_sales: DataFrame, product_returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the percentage of refunded lines and return records per line, by category and by size.

    `product_sales` has one row per product sold. Return records are counted even if they match no order line.
    """
    return_counts = product_returns.groupBy("product_id").agg(
        count("*").alias("n_records")
    )
    dimensions = {
        "category": col("category"),
        "size": null_outside_domain("size", SIZES),
    }
    breakdowns = stack(
        {"dimension": dimension, "label": label}
        for dimension, label in dimensions.items()
    )
    n_lines = F.sum("n_lines")
    rates = (
        products.join(
            product_sales.select("product_id", "n_lines", "refunded_lines"),
            "product_id",
            "left",
        )
        .join(return_counts, "product_id", "left")
        .select(breakdowns, "n_lines", "refunded_lines", "n_records")
        .groupBy("dimension", "label")
        .agg(
            n_lines.alias("n_lines"),
            percent(F.sum("refunded_lines"), n_lines).alias("refunded_line_pct"),
            sum_or_zero("n_records").alias("n_return_records"),
            ratio(sum_or_zero("n_records"), n_lines).alias("records_per_line"),
        )
        .dropna(subset=["label", "n_lines"])
    )
    refund_rate_rank = rank_by(desc("refunded_line_pct"), "label", within=["dimension"])
    return rates.withColumn(
        "sort_order",
        when(col("dimension") == "size", domain_rank("label", SIZES)).otherwise(
            refund_rate_rank
        ),
    )
