"""Inventory analytics: GMROI, dead stock, reorder points and stockout seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    month,
    pmod,
    struct,
    zeroifnull,
)

from ledgerloom.functions.labels import fill_unknown
from ledgerloom.functions.money import margin
from ledgerloom.functions.numeric import (
    ColumnOrName,
    as_double,
    double_literal,
    nan_to_null,
    positive_or,
    ratio,
)
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.sources.storage import materialize

DAYS_PER_SNAPSHOT = 30


def latest_snapshot() -> Column:
    """Return an aggregate expression for a product's latest (snapshot_date, stock_on_hand).

    Null dates sort as the oldest, and ties on date resolve to the larger stock count.
    """
    return F.max(struct("snapshot_date", "stock_on_hand"))


def summarize_stock_history(inventory: DataFrame) -> DataFrame:
    """Aggregate all snapshots to one row per product, including duplicates and recounts."""
    return inventory.groupBy("product_id").agg(
        F.sum("units_sold").alias("units_sold"),
        count("snapshot_date").alias("n_months"),
        avg("units_sold").alias("avg_monthly_units_sold"),
        avg("stock_on_hand").alias("avg_stock"),
        avg(nan_to_null("fill_rate")).alias("avg_fill_rate"),
        avg(nan_to_null("sell_through_rate")).alias("avg_sell_through"),
        avg("stockout_days").alias("avg_stockout_days"),
        latest_snapshot()["stock_on_hand"].alias("latest_stock"),
    )


def gmroi(units: ColumnOrName) -> Column:
    """Compute gross margin return on inventory: margin on `units` divided by mean inventory cost, or 0 if undefined."""
    gross_margin = as_double(col("price") - col("cogs")) * as_double(units)
    return zeroifnull(
        ratio(gross_margin, positive_or(col("avg_stock") * as_double("cogs"), None))
    )


def build_inventory_plan(
    inventory: DataFrame,
    products: DataFrame,
    lead_days: int = 30,
    safety_days: int = 15,
    per_year: bool = False,
) -> DataFrame:
    """Compute GMROI, daily demand, safety stock and reorder point for each stocked product.

    GMROI covers the product's full history, or is annualized if `per_year` is set.
    """
    units = col("units_sold")
    days = greatest(col("n_months") * DAYS_PER_SNAPSHOT, lit(1))
    numerator = units * (lead_days + safety_days)
    # Use integer ceiling division: in floating point, 45 * (62 / 30) evaluates to slightly more than 93.
    reorder_point = call_function("div", numerator + pmod(-numerator, days), days)
    return (
        summarize_stock_history(inventory)
        .join(products, "product_id")
        .select(
            "product_id",
            "category",
            "units_sold",
            "n_months",
            "avg_stock",
            "latest_stock",
            gmroi(ratio(units * 12, "n_months") if per_year else units).alias("gmroi"),
            ratio(units, days).alias("daily_demand"),
            ratio(units * safety_days, days).alias("safety_stock"),
            reorder_point.alias("reorder_point"),
        )
    )


def compute_category_gmroi(inventory_plan: DataFrame) -> DataFrame:
    """Compute mean GMROI and the sum of reorder points per category. A GMROI of 1 is break-even."""
    return (
        inventory_plan.filter(isnotnull("category"))
        .groupBy("category")
        .agg(
            count("*").alias("n_products"),
            avg("gmroi").alias("avg_gmroi"),
            F.sum("reorder_point").alias("total_reorder_point"),
            (avg("gmroi") >= 1).alias("breaks_even"),
        )
    )


def flag_dead_stock(
    inventory: DataFrame, products: DataFrame, quantile: float = 0.25
) -> DataFrame:
    """Flag in-stock products whose sell-through and list margin are both at or below the given quantile."""
    product_metrics = materialize(
        summarize_stock_history(inventory)
        .join(products, "product_id", "left")
        .select(
            "product_id",
            "avg_sell_through",
            margin("price", "cogs").alias("margin"),
            "latest_stock",
        )
    )
    cutoffs = exact_quantiles(
        product_metrics, ["avg_sell_through", "margin"], [quantile]
    )
    sell_through_cutoff, margin_cutoff = (
        double_literal(cutoff) for (cutoff,) in cutoffs.values()
    )
    is_dead_stock = (
        (col("avg_sell_through") <= sell_through_cutoff)
        & (col("margin") <= margin_cutoff)
        & (col("latest_stock") > 0)
    )
    return product_metrics.withColumns(
        {
            "sell_through_limit": sell_through_cutoff,
            "margin_limit": margin_cutoff,
            "is_zombie": coalesce(is_dead_stock, lit(False)),
        }
    )


def compute_stockout_seasonality(
    inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute mean stockout days and the share of snapshots with a stockout, per category and calendar month."""
    source_cols = {
        "avg_stockout_days": "stockout_days",
        "stockout_rate": "stockout_flag",
    }
    product_month_totals = (
        inventory.filter(isnotnull("snapshot_date"))
        .groupBy("product_id", month("snapshot_date").alias("month_no"))
        .agg(
            count("*").alias("n_snapshots"),
            *(F.sum(name).alias(name) for name in source_cols.values()),
            *(count(name).alias(f"n_{name}") for name in source_cols.values()),
        )
    )
    return (
        product_month_totals.join(products, "product_id", "left")
        .groupBy(fill_unknown("category"), "month_no")
        .agg(
            F.sum("n_snapshots").alias("n_snapshots"),
            *(
                ratio(F.sum(name), F.sum(f"n_{name}")).alias(metric)
                for metric, name in source_cols.items()
            ),
        )
    )
