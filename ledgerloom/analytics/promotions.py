"""Promotion analytics: lift, ROI, cannibalization and discount targeting."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    median,
    nullifzero,
    when,
    zeroifnull,
)

from ledgerloom.facts.master import NO_PROMO_TYPE
from ledgerloom.functions.labels import fill_unknown
from ledgerloom.functions.money import (
    amount_ratio,
    margin_pct,
    mean_amount,
    cast_amounts_to_double,
)
from ledgerloom.functions.numeric import (
    clip,
    percent,
    percent_change,
    ratio,
    sum_or_zero,
)
from ledgerloom.operators.summaries import (
    is_highest,
    is_lowest,
    window_aggregate,
    rank_by,
)
from ledgerloom.sources.schemas import AGE_GROUPS

# Typical cost of goods sold (COGS) in fashion retail, as a share of list revenue.
ASSUMED_COST_SHARE = Decimal("0.55")


def compute_promo_lift(lines: DataFrame) -> DataFrame:
    """Return one row with the share of lines with a promo id and mean line revenue with and without a known promotion.

    Falls back to the overall mean for an empty group or a zero baseline.
    """
    # Dates are the only attributes that the master table leaves null for a missing promotion.
    is_promoted = isnotnull("start_date_p1")
    revenue = col("net_revenue")
    overall_mean = mean_amount(revenue)
    means = lines.agg(
        count("*").alias("n_lines"),
        percent(F.sum("has_promo"), count("*")).alias("promo_id_pct"),
        coalesce(mean_amount(when(is_promoted, revenue)), overall_mean).alias(
            "avg_promoted"
        ),
        coalesce(
            nullifzero(mean_amount(when(~is_promoted, revenue))), overall_mean
        ).alias("avg_plain"),
    )
    baseline = col("avg_plain")
    return means.withColumn(
        "lift_pct", percent(col("avg_promoted") - baseline, baseline + 1e-9)
    )


def compute_promo_roi(amounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute revenue, margin and effective discount per primary promotion type.

    The best and worst types by margin are flagged, excluding `NO_PROMO_TYPE`.

    `amounts` holds order lines or any rollup that retains the promotion type. Without `line_cogs`, cost is estimated as
    `ASSUMED_COST_SHARE` of list revenue. Orders are counted separately, on `lines`, to keep the monetary columns out of
    the distinct count's shuffle.
    """
    promo_type = coalesce("promo_type_p1", lit(NO_PROMO_TYPE)).alias("promo_type")
    list_revenue = F.sum("line_revenue") + F.sum("discount_amount")
    cost = (
        sum_or_zero("line_cogs")
        if "line_cogs" in amounts.columns
        else list_revenue * lit(ASSUMED_COST_SHARE)
    )
    sums = amounts.groupBy(promo_type).agg(
        F.sum("net_revenue").alias("net_revenue"),
        cost.alias("total_cogs"),
        F.sum("discount_amount").alias("total_discount"),
        list_revenue.alias("list_revenue"),
        F.sum("quantity").alias("units"),
    )
    totals = sums.join(
        lines.groupBy(promo_type).agg(count_distinct("order_id").alias("n_orders")),
        "promo_type",
    )
    discount_pct = amount_ratio(col("total_discount") * 100, "list_revenue")
    metrics = totals.withColumns(
        {
            "margin_pct": zeroifnull(
                bround(clip(margin_pct("net_revenue", "total_cogs"), -100, 200), 1)
            ),
            "discount_pct": zeroifnull(bround(clip(discount_pct, 0, 200), 1)),
            "millions_per_order": bround(
                amount_ratio("net_revenue", col("n_orders") * 1e6), 3
            ),
        }
    )
    promo_margin = when(col("promo_type") != NO_PROMO_TYPE, col("margin_pct"))
    tiebreakers = (desc("net_revenue"), "promo_type")
    return cast_amounts_to_double(
        metrics.withColumns(
            {
                "is_best": is_highest(promo_margin, *tiebreakers),
                "is_worst": is_lowest(promo_margin, *tiebreakers),
            }
        )
    )


def compute_promo_cannibalization(products: DataFrame) -> DataFrame:
    """Compute mean revenue lift and mean gross profit erosion of promoted versus non-promoted lines per category.

    `products` has one row per product and `has_promo` value. Profit means exclude lines with unknown cost.
    """
    filters = {"plain": col("has_promo") == 0, "promo": col("has_promo") == 1}

    def compute_line_mean(amount_col: str, cond: Column) -> Column:
        is_included = cond & isnotnull(amount_col)
        sums = (F.sum(when(is_included, col(name))) for name in (amount_col, "n_lines"))
        return zeroifnull(amount_ratio(*sums))

    means = (
        products.filter(isnotnull("category"))
        .groupBy("category")
        .agg(
            *(
                compute_line_mean("net_revenue", cond).alias(f"avg_revenue_{group}")
                for group, cond in filters.items()
            ),
            *(
                compute_line_mean("gross_profit", cond).alias(f"avg_profit_{group}")
                for group, cond in filters.items()
            ),
            *(
                sum_or_zero(when(cond, col("quantity"))).alias(f"units_{group}")
                for group, cond in filters.items()
            ),
        )
    )
    return means.withColumns(
        {
            "revenue_lift_pct": percent_change(
                "avg_revenue_promo", "avg_revenue_plain"
            ),
            "margin_erosion_pct": percent(
                col("avg_profit_plain") - col("avg_profit_promo"), "avg_profit_plain"
            ),
        }
    )


def rank_discount_targets(orders: DataFrame, n_targets: int = 5) -> DataFrame:
    """Rank (age group, region) segments by discount reliance: promoted line share divided by mean line revenue."""
    segments = (
        orders.filter(col("age_group").isin(*AGE_GROUPS))
        .groupBy("age_group", fill_unknown("region"))
        .agg(
            F.sum("net_revenue").alias("net_revenue"),
            ratio(F.sum("promo_lines"), F.sum("n_lines")).alias("promo_rate"),
            amount_ratio(F.sum("line_revenue"), F.sum("n_lines")).alias(
                "avg_line_revenue"
            ),
        )
        .withColumn("target_score", ratio("promo_rate", "avg_line_revenue"))
    )
    rank = rank_by(desc_nulls_last("target_score"), "age_group", "region")
    ranking_cols = {
        "target_rank": rank,
        "is_target": rank <= n_targets,
        "high_promo": col("promo_rate") > window_aggregate(median("promo_rate")),
        "high_spend": col("avg_line_revenue")
        > window_aggregate(median("avg_line_revenue")),
    }
    return cast_amounts_to_double(segments.withColumns(ranking_cols))
