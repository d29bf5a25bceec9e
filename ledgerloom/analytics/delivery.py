"""Delivery performance against the SLA (under five days) and the impact of delays on ratings and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, isnotnull

from ledgerloom.facts.lines import with_order, with_place
from ledgerloom.functions.labels import bucketize, first_match, fill_unknown
from ledgerloom.functions.numeric import ColumnOrName, percent
from ledgerloom.operators.statistics import box_statistics
from ledgerloom.operators.summaries import (
    is_highest,
    window_aggregate,
    share_pct,
    value_where,
)
from ledgerloom.sources.catalog import Catalog

ON_TIME = "on_time"
LATE = "late"
VERY_LATE = "very_late"

# Late delivery percentages above which a region is classified as "high" or "medium".
LATENESS_BANDS = {"high": 25, "medium": 15}


def classify_delivery_speed(days: ColumnOrName) -> Column:
    """Bucket `days` into on time (0-4), late (5-9) or very late (10-60). Other values are invalid and map to null."""
    return bucketize(days, (-1, 4, 9, 60), (ON_TIME, LATE, VERY_LATE))


def deliveries(catalog: Catalog) -> DataFrame:
    """Return `days_to_deliver` and `speed` for each order with a valid delivery time."""
    days = datediff("delivery_date", "ship_date")
    return (
        catalog["shipments"]
        .filter(classify_delivery_speed(days).isNotNull())
        .groupBy("order_id")
        .agg(F.max(days).alias("days_to_deliver"))
        .withColumn("speed", classify_delivery_speed("days_to_deliver"))
    )


def get_deliveries_with_location(catalog: Catalog) -> DataFrame:
    """Return `deliveries` enriched with the destination location."""
    return with_place(with_order(deliveries(catalog), catalog), catalog)


def with_rating(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's mean `rating`, so orders are weighted equally regardless of review count."""
    return orders.join(
        reviews.groupBy("order_id").agg(avg("rating").alias("rating")),
        "order_id",
        "left",
    )


def compute_sla_impact(
    rated_deliveries: DataFrame, product_returns: DataFrame
) -> DataFrame:
    """Compute order count, mean rating and return rate per delivery speed, with deltas from the on-time baseline."""
    return_flags = product_returns.groupBy("order_id").agg(
        (F.sum("return_quantity") > 0).alias("is_returned")
    )
    speed_metrics = (
        rated_deliveries.join(return_flags, "order_id", "left")
        .groupBy("speed")
        .agg(
            count("*").alias("n_orders"),
            avg("rating").alias("avg_rating"),
            percent(count_if("is_returned"), count("*")).alias("return_rate_pct"),
        )
    )

    def get_on_time_baseline(metric: str) -> Column:
        return window_aggregate(value_where(col("speed") == ON_TIME, metric))

    return speed_metrics.select(
        "speed",
        "n_orders",
        share_pct("n_orders").alias("order_share_pct"),
        "avg_rating",
        "return_rate_pct",
        (get_on_time_baseline("avg_rating") - col("avg_rating")).alias("rating_drop"),
        (col("return_rate_pct") - get_on_time_baseline("return_rate_pct")).alias(
            "return_increase"
        ),
    )


def summarize_sla_by_region(rated_deliveries: DataFrame) -> DataFrame:
    """Summarize mean delivery time, mean rating and SLA violation rate per non-null region, flagging the worst."""
    regions = (
        rated_deliveries.filter(isnotnull("region"))
        .groupBy("region")
        .agg(
            count("*").alias("n_orders"),
            avg("days_to_deliver").alias("avg_days"),
            avg("rating").alias("avg_rating"),
            percent(count_if(col("speed") != ON_TIME), count("*")).alias(
                "violation_pct"
            ),
        )
    )
    bands = {
        band: col("violation_pct") > threshold
        for band, threshold in LATENESS_BANDS.items()
    }
    return regions.withColumns(
        {
            "band": first_match(bands, "low"),
            "is_worst": is_highest("violation_pct", "region"),
        }
    )


def compare_regional_delivery_times(orders: DataFrame, max_days: int = 30) -> DataFrame:
    """Compute box plot statistics per region and the national median for `days_to_deliver` from 0 to `max_days`."""
    filtered = orders.filter(col("days_to_deliver").between(0, max_days)).withColumn(
        "region", fill_unknown("region")
    )
    return box_statistics(filtered, "region", "days_to_deliver").select(
        "region",
        col("n_rows").alias("n_orders"),
        *(col(name).alias(f"{name}_days") for name in ("q1", "median", "q3")),
        "whisker_low",
        "whisker_high",
        col("overall_median").alias("overall_median_days"),
    )
