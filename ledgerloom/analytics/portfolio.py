"""Product portfolio analytics for identifying products to promote or discontinue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, isnotnull, zeroifnull

from ledgerloom.functions.labels import first_match, lookup
from ledgerloom.functions.money import margin, margin_pct
from ledgerloom.functions.numeric import (
    as_double,
    clip,
    double_literal,
    percent,
    sum_or_zero,
)
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.operators.rows import seeded_sample
from ledgerloom.operators.summaries import is_highest, share_pct
from ledgerloom.settings import SEED
from ledgerloom.sources.storage import materialize

DOGS = "Dogs"

RECOMMENDATIONS = {
    "Stars": "Invest in stock and visibility",
    "Cash Cows": "Defend volume and negotiate costs down",
    "Question Marks": "Test whether more exposure brings volume",
    DOGS: "Sell off the stock and retire",
}


def classify_product_portfolio(products: DataFrame) -> DataFrame:
    """Classify each sold product by whether its revenue and margin are strictly above their respective medians."""
    cost = zeroifnull("line_cogs")
    product_metrics = materialize(
        products.select(
            "product_id",
            "category",
            "net_revenue",
            cost.alias("total_cogs"),
            col("quantity").alias("units"),
            "n_orders",
            percent("refunded_lines", "n_lines").alias("return_rate_pct"),
            zeroifnull(
                bround(clip(margin_pct("net_revenue", cost), -200, 200), 2)
            ).alias("margin_pct"),
        )
    )
    medians = exact_quantiles(product_metrics, ["net_revenue", "margin_pct"], [0.5])
    is_high_revenue, is_high_margin = (
        as_double(name) > double_literal(median) for name, (median,) in medians.items()
    )
    rules = {
        "Stars": is_high_revenue & is_high_margin,
        "Cash Cows": is_high_revenue,
        "Question Marks": is_high_margin,
    }
    total_revenue = product_metrics.agg(F.sum("net_revenue")).scalar()
    return product_metrics.select(
        *product_metrics.drop("margin_pct").columns,
        percent("net_revenue", total_revenue).alias("revenue_share_pct"),
        "margin_pct",
        first_match(rules, DOGS).alias("portfolio_class"),
    )


def summarize_portfolio(portfolio: DataFrame) -> DataFrame:
    """Summarize product count, revenue, mean margin, mean return rate and recommended action per portfolio class."""
    class_metrics = portfolio.groupBy("portfolio_class").agg(
        count("*").alias("n_products"),
        F.sum("net_revenue").alias("total_revenue"),
        avg("margin_pct").alias("avg_margin_pct"),
        avg("return_rate_pct").alias("avg_return_rate_pct"),
    )
    return class_metrics.select(
        "portfolio_class",
        "n_products",
        as_double("total_revenue").alias("total_revenue"),
        share_pct("total_revenue").alias("revenue_share_pct"),
        "avg_margin_pct",
        "avg_return_rate_pct",
        lookup("portfolio_class", RECOMMENDATIONS).alias("recommendation"),
    )


def aggregate_units_sold(order_items: DataFrame) -> DataFrame:
    """Aggregate line count, units and promoted line count per sold product. No join is required."""
    counts = (
        count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        count("promo_id").alias("promo_lines"),
    )
    return order_items.groupBy("product_id").agg(*counts)


def compute_segment_mix_margin(
    products: DataFrame, product_sales: DataFrame
) -> DataFrame:
    """Compute each segment's share of order lines and the mean list margin of its products, including unsold ones.

    `product_sales` is the output of `aggregate_units_sold`.
    """
    segments = (
        products.filter(isnotnull("segment"))
        .join(product_sales, "product_id", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("n_products"),
            sum_or_zero("n_lines").alias("n_lines"),
            avg(margin("price", "cogs")).alias("avg_margin"),
        )
    )
    return segments.select(
        "segment",
        "n_products",
        "n_lines",
        share_pct("n_lines").alias("line_share_pct"),
        "avg_margin",
        is_highest("avg_margin", "segment").alias("is_best_margin"),
    )


def sample_products(
    order_items: DataFrame, size: int = 800, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of sold products for plotting. Sampling is uniform, regardless of sales volume."""
    sample = seeded_sample(aggregate_units_sold(order_items), "product_id", size, seed)
    return sample.select("product_id", "draw_no", "n_lines", "units")
