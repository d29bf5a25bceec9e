"""Revenue analytics: trends, top-k rankings, seasonality and growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    year,
)

from ledgerloom.facts.rollups import SALES_SERIES, STORE_DAY
from ledgerloom.functions.labels import first_match, fill_unknown
from ledgerloom.functions.money import amount_ratio, cast_amounts_to_double
from ledgerloom.functions.numeric import as_double, percent_change
from ledgerloom.operators.summaries import (
    is_highest,
    is_lowest,
    window_aggregate,
    top_k,
)

HIGH_SEASON_INDEX = 1.5


def compute_revenue_trend(orders: DataFrame, window_rows: int = 30) -> DataFrame:
    """Compute daily revenue per store and its trailing mean over `window_rows` days with sales."""
    daily_totals = (
        orders.filter(isnotnull("order_date"))
        .groupBy(*STORE_DAY)
        .agg(as_double(F.sum("net_revenue")).alias("net_revenue"))
    )
    return daily_totals.withColumn(
        f"trailing_mean_{window_rows}",
        SALES_SERIES.trailing(avg, "net_revenue", window_rows),
    )


def get_top_by_revenue(facts: DataFrame, dimension: str, k: int = 10) -> DataFrame:
    """Return the top `k` non-null values of `dimension` by net revenue."""
    totals = (
        facts.filter(isnotnull(dimension))
        .groupBy(col(dimension).alias("label"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    top_rows = top_k(totals, [desc("net_revenue"), "label"], k, "revenue_rank")
    return cast_amounts_to_double(
        top_rows.select(
            lit(dimension).alias("dimension"), "revenue_rank", "label", "net_revenue"
        )
    )


def compute_seasonal_index(
    ledger: DataFrame, keys: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Divide each calendar month's mean daily ledger revenue by the overall mean, flagging the peak and low months.

    If `keys` is empty, the index is computed across all stores.
    """
    monthly_totals = ledger.groupBy(
        *keys, F.month("ledger_date").alias("month_no")
    ).agg(F.sum("revenue").alias("revenue"), count("*").alias("n_days"))
    revenue = col("revenue")
    n_days = col("n_days")
    index = col("seasonal_index")
    # Cross-multiply the ratio of means so that the exact sums are divided only once before rounding.
    raw_index = amount_ratio(
        revenue * window_aggregate(F.sum(n_days), keys),
        window_aggregate(F.sum(revenue), keys) * n_days,
    )
    monthly_indices = monthly_totals.select(
        *keys,
        "month_no",
        amount_ratio(revenue, n_days).alias("avg_revenue"),
        bround(raw_index, 3).alias("seasonal_index"),
    )
    return monthly_indices.withColumns(
        {
            "band": first_match(
                {
                    "high": index >= HIGH_SEASON_INDEX,
                    "medium": index >= 1,
                    "low": index < 1,
                }
            ),
            "is_peak": is_highest(index, "month_no", within=keys),
            "is_low": is_lowest(index, "month_no", within=keys),
        }
    )


def compute_category_seasonality(facts: DataFrame) -> DataFrame:
    """Pivot category revenue across all years by `month_no` into m01 to m12, from line-level or aggregated facts."""
    return cast_amounts_to_double(
        facts.dropna(subset=["category", "month_no"])
        .groupBy("category")
        .pivot("month_no", list(range(1, 13)))
        .agg(F.sum("net_revenue"))
        .toDF("category", *(f"m{month:02d}" for month in range(1, 13)))
    )


def compute_annual_growth(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute annual revenue and growth over the previous year with data, overall and per region.

    Overall revenue comes from the ledger and regional revenue from order lines. Partial years are not adjusted.
    """
    overall_totals = ledger.groupBy(
        lit("ledger").alias("basis"),
        lit("All").alias("region"),
        year("ledger_date").alias("year_no"),
    ).agg(F.sum("revenue").alias("revenue"))
    regional_totals = (
        orders.filter(isnotnull("order_date"))
        .groupBy(
            lit("lines").alias("basis"),
            fill_unknown("region"),
            year("order_date").alias("year_no"),
        )
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    previous_revenue = lag("revenue").over(
        Window.partitionBy("basis", "region").orderBy("year_no")
    )
    annual_totals = overall_totals.unionByName(regional_totals)
    return cast_amounts_to_double(
        annual_totals.withColumn(
            "growth_pct", percent_change("revenue", previous_revenue)
        )
    )
