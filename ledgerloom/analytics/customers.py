"""Customer acquisition and order frequency analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    least,
    lit,
    percentile,
    when,
)

from ledgerloom.functions.labels import fill_unknown
from ledgerloom.functions.money import mean_amount, cast_amounts_to_double
from ledgerloom.functions.numeric import clip, nan_to_null, ratio, sum_or_zero
from ledgerloom.operators.rows import stack
from ledgerloom.operators.series import Series
from ledgerloom.operators.summaries import (
    is_highest,
    is_lowest,
    window_aggregate,
    rank_by,
    share_pct,
)

# When conversion is not tracked, it is estimated as this fraction of non-bounced sessions.
ENGAGED_CONVERSION_RATE = 0.05


def aggregate_customer_spend(orders: DataFrame, *attribute_cols: str) -> DataFrame:
    """Aggregate revenue and order count per customer, keeping `attribute_cols`. Guest orders are excluded."""
    return (
        orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id", *attribute_cols)
        .agg(F.sum("net_revenue").alias("spend"), count("*").alias("n_orders"))
    )


def rank_channels_by_ltv(customers: DataFrame) -> DataFrame:
    """Rank acquisition channels by customer lifetime value (mean `spend` from `aggregate_customer_spend`)."""
    channels = customers.groupBy(fill_unknown("acquisition_channel")).agg(
        count("*").alias("n_customers"),
        mean_amount("spend").alias("avg_ltv"),
        avg("n_orders").alias("avg_orders"),
        F.sum("spend").alias("total_revenue"),
    )
    comparison_cols = {
        "revenue_share_pct": share_pct("total_revenue"),
        "ltv_rank": rank_by(desc("avg_ltv"), "acquisition_channel"),
    }
    return cast_amounts_to_double(channels.withColumns(comparison_cols))


def summarize_traffic_quality(web_traffic: DataFrame) -> DataFrame:
    """Summarize sessions, mean bounce rate and mean conversion rate per traffic source.

    Without a `conversion_rate` column, conversion is estimated from bounce rates, which are all treated as percentages
    if any exceeds 1. The estimate is linear, so scaling is applied to each source's mean to avoid a second scan.
    """
    bounce_rate = nan_to_null("bounce_rate")
    has_conversion_rate = "conversion_rate" in web_traffic.columns
    sources = web_traffic.groupBy("traffic_source").agg(
        F.sum("sessions").alias("total_sessions"),
        avg(bounce_rate).alias("avg_bounce_rate"),
        avg(
            nan_to_null("conversion_rate")
            if has_conversion_rate
            else clip(bounce_rate, 0, 100)
        ).alias("basis"),
        F.max(bounce_rate).alias("max_bounce"),
    )
    scale = when(window_aggregate(F.max("max_bounce")) > 1, 100).otherwise(1)
    conversion = (
        col("basis")
        if has_conversion_rate
        else (1 - col("basis") / scale) * ENGAGED_CONVERSION_RATE
    )
    return (
        sources.withColumn("avg_conversion_rate", conversion)
        .filter(isnotnull("traffic_source"))
        .withColumn("is_lowest_bounce", is_lowest("avg_bounce_rate", "traffic_source"))
        .drop("basis", "max_bounce")
    )


def compute_order_gap_distribution(shop_orders: DataFrame) -> DataFrame:
    """Compute the frequency distribution of days between a customer's consecutive orders.

    Orders are pre-aggregated by customer and day, so window partitions hold at most one row per date, even for
    resellers. `n_first_gaps` counts only each customer's first gap, so it sums to the number of repeat customers.
    """
    series = Series(("customer_id",), "order_date")
    daily_orders = (
        shop_orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "order_date")
        .count()
    )
    order_history = daily_orders.withColumns(
        {
            "since_previous": datediff("order_date", series.lag("order_date", 1)),
            "earlier_orders": F.sum("count").over(series.ordered()) - col("count"),
        }
    )

    def build_gap_row(
        gap_days: Column, n_gaps: Column, is_first: Column
    ) -> dict[str, Column]:
        return {
            "gap_days": gap_days,
            "n_gaps": n_gaps.cast("long"),
            "is_first": is_first,
        }

    n_prior_orders = col("earlier_orders")
    cross_day_gaps = build_gap_row(
        col("since_previous"), least(n_prior_orders, lit(1)), n_prior_orders == 1
    )
    same_day_gaps = build_gap_row(lit(0), col("count") - 1, n_prior_orders == 0)
    return (
        order_history.select(stack([cross_day_gaps, same_day_gaps]))
        .filter(col("n_gaps") > 0)
        .groupBy("gap_days")
        .agg(
            F.sum("n_gaps").alias("n_gaps"), count_if("is_first").alias("n_first_gaps")
        )
    )


def compute_median_order_gap(shop_orders: DataFrame) -> DataFrame:
    """Return one row with the repeat customer count, the order gap count and the exact median gap in days."""
    return compute_order_gap_distribution(shop_orders).agg(
        sum_or_zero("n_first_gaps").alias("n_repeat_customers"),
        sum_or_zero("n_gaps").alias("n_gaps"),
        percentile("gap_days", 0.5, col("n_gaps")).alias("median_gap_days"),
    )


def compute_orders_per_customer(
    shop_orders: DataFrame, shop_customers: DataFrame
) -> DataFrame:
    """Compute orders per registered customer by raw `age_group` value, including customers with no orders."""
    order_counts = shop_orders.groupBy("customer_id").agg(count("*").alias("n_orders"))
    age_groups = (
        shop_customers.filter(isnotnull("age_group"))
        .join(order_counts, "customer_id", "left")
        .groupBy("age_group")
        .agg(count("*").alias("n_customers"), sum_or_zero("n_orders").alias("n_orders"))
        .withColumn("orders_per_customer", ratio("n_orders", "n_customers"))
    )
    return age_groups.withColumn(
        "is_highest", is_highest("orders_per_customer", "age_group")
    )
