"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    lower,
    unix_date,
    when,
)

from ledgerloom.functions.labels import first_match, lookup
from ledgerloom.functions.money import mean_amount, cast_amounts_to_double
from ledgerloom.functions.numeric import ColumnOrName, percent
from ledgerloom.operators.quantiles import quantile_bins
from ledgerloom.operators.summaries import window_aggregate, share_pct
from ledgerloom.sources.storage import materialize

MEASURES = ("recency_days", "frequency", "monetary")
N_BINS = 5

# Statuses of orders that have shipped from the warehouse.
FULFILLED_STATUSES = ("delivered", "shipped", "returned", "completed")

CHAMPIONS, AT_RISK = "Champions", "At-Risk"

RECOMMENDATIONS = {
    CHAMPIONS: "Reward with early access and ask for referrals",
    "Loyal": "Grow the basket with bundles and loyalty points",
    "New Customers": "Earn a second order with a welcome series",
    AT_RISK: "Win back with a personal, time-limited offer",
    "Cant Lose": "Get in touch directly and find out why they left",
    "Lost": "Keep to low-cost automated reminders",
    "Potential": "Nudge with recommendations from past orders",
}


def is_fulfilled(status: ColumnOrName) -> Column:
    """Check whether the raw status is in `FULFILLED_STATUSES`, ignoring case."""
    return lower(status).isin(*FULFILLED_STATUSES)


def aggregate_fulfilled_orders(
    orders: DataFrame, status: str = "order_status"
) -> DataFrame:
    """Compute the `last_day`, count and revenue of fulfilled orders per customer; null for guests or if there are none.

    `last_any_day` covers all orders, and its maximum is the snapshot date for recency. Dates are Unix epoch days.
    """
    is_eligible = is_fulfilled(status) & isnotnull("customer_id")
    epoch_day = unix_date("order_date")
    return orders.groupBy("customer_id").agg(
        F.max(epoch_day).alias("last_any_day"),
        F.max(when(is_eligible, epoch_day)).alias("last_day"),
        F.sum(when(is_eligible, 1)).alias("frequency"),
        F.sum(when(is_eligible, col("net_revenue"))).alias("monetary"),
    )


def rfm_measures(orders: DataFrame, status: str = "order_status") -> DataFrame:
    """Compute RFM measures for each customer with a fulfilled order, materializing the per-customer aggregate.

    Recency is measured in days up to the latest date of any order with lines, regardless of status or customer.
    """
    customers = materialize(aggregate_fulfilled_orders(orders, status))
    snapshot_day = customers.agg(F.max("last_any_day")).first()[0]
    recency = lit(snapshot_day).cast("int") - col("last_day")
    return customers.filter(isnotnull("last_day")).select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def assign_segment(r: Column, f: Column, m: Column) -> Column:
    """Return the first segment whose rule matches the RFM scores, defaulting to "Potential"."""
    segment_rules = {
        CHAMPIONS: (r >= 4) & (f >= 4) & (m >= 4),
        "Loyal": (r >= 3) & (f >= 3),
        "New Customers": (r >= 4) & (f <= 2),
        AT_RISK: (r <= 2) & (f >= 3) & (m >= 3),
        "Cant Lose": (r <= 2) & (m >= 3),
        "Lost": r == 1,
    }
    return first_match(segment_rules, "Potential")


def compute_rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each measure from 1 (worst) to 5 (best) using exact quintiles, and assign each customer a segment."""
    bins = quantile_bins(measures, MEASURES, "customer_id", N_BINS)
    scores = {
        "r_score": N_BINS + 1 - bins["recency_days"],
        "f_score": bins["frequency"],
        "m_score": bins["monetary"],
    }
    r, f, m = map(col, scores)
    return measures.withColumns(scores).withColumns(
        {"rfm_score": r + f + m, "segment": assign_segment(r, f, m)}
    )


def summarize_rfm_segments(scores: DataFrame) -> DataFrame:
    """Return the customer count, revenue and recommended action for each segment.

    `focus_share_pct` is the percentage of customers in the priority marketing segments: Champions and At-Risk.
    """
    segment_stats = scores.groupBy("segment").agg(
        count("*").alias("n_customers"),
        F.sum("monetary").alias("total_revenue"),
        avg("recency_days").alias("avg_recency_days"),
        avg("frequency").alias("avg_frequency"),
        mean_amount("monetary").alias("avg_monetary"),
    )
    n_focus_customers = when(
        col("segment").isin(CHAMPIONS, AT_RISK), col("n_customers")
    ).otherwise(0)
    summary_cols = {
        "revenue_share_pct": share_pct("total_revenue"),
        "customer_share_pct": share_pct("n_customers"),
        "focus_share_pct": percent(
            window_aggregate(F.sum(n_focus_customers)),
            window_aggregate(F.sum("n_customers")),
        ),
        "recommendation": lookup("segment", RECOMMENDATIONS),
    }
    return cast_amounts_to_double(segment_stats.withColumns(summary_cols))
