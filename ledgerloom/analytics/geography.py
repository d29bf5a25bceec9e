"""Revenue by geography and analysis of underserved markets. Locations are based on the delivery address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    median,
    rint,
)

from ledgerloom.analytics.delivery import ON_TIME
from ledgerloom.functions.labels import UNKNOWN, fill_unknown
from ledgerloom.functions.money import amount_ratio, cast_amounts_to_double
from ledgerloom.functions.numeric import percent
from ledgerloom.operators.summaries import window_aggregate, rank_by, share_pct, top_k

ON_TIME_TARGET_PCT = 85


def summarize_region_performance(orders: DataFrame) -> DataFrame:
    """Summarize revenue, customers and orders per region, and compare revenue per customer across regions."""
    totals = orders.groupBy(fill_unknown("region")).agg(
        F.sum("net_revenue").alias("total_revenue"),
        count_distinct("customer_id").alias("n_customers"),
        count("*").alias("n_orders"),
        amount_ratio(F.sum("net_revenue"), F.sum("n_lines")).alias("avg_line_revenue"),
    )
    revenue_per_customer = rint(amount_ratio("total_revenue", "n_customers"))
    comparison_cols = {
        "revenue_share_pct": share_pct("total_revenue"),
        "revenue_per_customer": revenue_per_customer,
        "above_median": coalesce(
            revenue_per_customer > window_aggregate(median(revenue_per_customer)),
            lit(False),
        ),
        "revenue_rank": rank_by(desc("total_revenue"), "region"),
    }
    return cast_amounts_to_double(totals.withColumns(comparison_cols))


def compute_region_opportunity(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join `summarize_region_performance` with each region's on-time delivery percentage."""
    on_time_rates = (
        deliveries.filter(col("region") != UNKNOWN)
        .groupBy("region")
        .agg(
            percent(count_if(col("speed") == ON_TIME), count("*")).alias("on_time_pct")
        )
    )
    meets_target = coalesce(col("on_time_pct") >= ON_TIME_TARGET_PCT, lit(False))
    return (
        summarize_region_performance(orders)
        .join(on_time_rates, "region", "left")
        .withColumn("meets_target", meets_target)
    )


def get_top_districts(orders: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` districts by revenue. The grouping key includes region, as district names are not unique."""
    totals = orders.groupBy(fill_unknown("region"), fill_unknown("district")).agg(
        F.sum("net_revenue").alias("total_revenue"),
        count_distinct("customer_id").alias("n_customers"),
    )
    top_districts = top_k(
        totals, [desc("total_revenue"), "region", "district"], k, "revenue_rank"
    )
    revenue_per_customer = amount_ratio(
        "total_revenue", greatest("n_customers", lit(1))
    )
    return cast_amounts_to_double(
        top_districts.select(
            "revenue_rank",
            *totals.columns,
            revenue_per_customer.alias("revenue_per_customer")
        )
    )
