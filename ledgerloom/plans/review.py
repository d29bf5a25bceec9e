"""Business review job: runs eight analyses on the master table and estimates their business impact."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.analytics import (
    customers,
    delivery,
    geography,
    inventory,
    portfolio,
    promotions,
    returns,
    rfm,
    sales,
)
from ledgerloom.facts.master import MASTER, build_master
from ledgerloom.facts.repair import read_exported_master
from ledgerloom.facts.rollups import aggregate_by_product
from ledgerloom.functions.money import amount_ratio, cast_amounts_to_double
from ledgerloom.functions.numeric import as_double, double_literal, sum_or_zero
from ledgerloom.operators.rows import union_all
from ledgerloom.operators.salting import HOT_KEY_MIN_SHARE, find_hot_keys
from ledgerloom.operators.summaries import value_where
from ledgerloom.session import map_concurrently, run_concurrently
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# Planning assumptions for the impact estimates.
AVOIDABLE_REFUND_RATE = 0.30
WIN_BACK_RATE = 0.20
DOG_PRODUCT_SAVINGS_RATE = 0.15
FAST_DELIVERY_RETURN_REDUCTION = 0.5
EXCESS_STOCK_DAYS = 30

_ORDER_COLUMNS = (
    "status_as_entered",
    "region",
    "district",
    "customer_id",
    "order_date",
)
_CUSTOMER_COLUMNS = ("acquisition_channel", "gender", "age_group")
_LINE_COLUMNS = (
    "order_id",
    "line_seq",
    "product_id",
    "category",
    "month_no",
    "has_promo",
    "promo_type_p1",
    "start_date_p1",
)
_MEASURES = (
    "quantity",
    "discount_amount",
    "line_revenue",
    "net_revenue",
    "line_cogs",
    "gross_profit",
)
_RETURN_COLUMNS = ("refund_amount", "return_quantity", "is_returned")
_USED_COLUMNS = (
    _LINE_COLUMNS + _ORDER_COLUMNS + _CUSTOMER_COLUMNS + _MEASURES + _RETURN_COLUMNS
)

# Source columns for revenue, cost, profit, channel and region. A missing Parquet column would be read as null.
_SOURCE_COLUMNS = {
    "order_items": (
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
    ),
    "product_returns": ("order_id", "product_id", "refund_amount"),
    "products": ("product_id", "cogs"),
    "shop_orders": ("order_id", "customer_id", "zip"),
    "shop_customers": ("customer_id", "acquisition_channel"),
    "zip_areas": ("zip", "region"),
}


@dataclass(frozen=True)
class _Review:
    """Fact tables shared by the analyses. Each method builds one analysis and returns its tables keyed by name."""

    tables: Catalog
    lines: DataFrame
    orders: DataFrame
    deliveries: DataFrame

    def promotions(self) -> dict[str, DataFrame]:
        return {
            "promo_lift": promotions.compute_promo_lift(self.lines),
            "promo_roi": promotions.compute_promo_roi(self.lines, self.lines),
        }

    def returns(self) -> dict[str, DataFrame]:
        customer_returns = returns.aggregate_customer_returns(
            self.orders, "gender", "age_group"
        )
        return {
            "returns_overview": returns.summarize_returns(self.orders),
            "returns_by_category": returns.summarize_returns_by_category(self.orders),
            "returns_by_demographic": returns.summarize_returns_by_demographic(
                customer_returns
            ),
            "return_reasons": returns.summarize_return_reasons(
                self.tables["product_returns"], self.tables["products"]
            ),
        }

    def segments(self) -> dict[str, DataFrame]:
        scores = rfm.compute_rfm_scores(
            rfm.rfm_measures(self.orders, status="status_as_entered")
        )
        return {
            "rfm_scores": cast_amounts_to_double(scores),
            "rfm_segments": rfm.summarize_rfm_segments(scores),
        }

    def channels(self) -> dict[str, DataFrame]:
        return {
            "channel_ltv": customers.rank_channels_by_ltv(
                customers.aggregate_customer_spend(self.orders, "acquisition_channel")
            ),
            "traffic_quality": customers.summarize_traffic_quality(
                self.tables["web_traffic"]
            ),
        }

    def seasons(self) -> dict[str, DataFrame]:
        ledger = self.tables["daily_ledger"]
        return {
            "seasonal_index": sales.compute_seasonal_index(ledger),
            "overall_seasonal_index": sales.compute_seasonal_index(ledger, keys=()),
            "category_seasonality": sales.compute_category_seasonality(self.lines),
            "stockout_seasonality": inventory.compute_stockout_seasonality(
                self.tables["inventory"], self.tables["products"]
            ),
            "annual_growth": sales.compute_annual_growth(ledger, self.orders),
        }

    def delivery(self) -> dict[str, DataFrame]:
        return {
            "sla_impact": delivery.compute_sla_impact(
                self.deliveries, self.tables["product_returns"]
            ),
            "sla_by_region": delivery.summarize_sla_by_region(self.deliveries),
        }

    def portfolio(self) -> dict[str, DataFrame]:
        classified = portfolio.classify_product_portfolio(
            aggregate_by_product(self.lines, "category")
        )
        return {
            "product_portfolio": cast_amounts_to_double(classified),
            "portfolio_summary": portfolio.summarize_portfolio(classified),
        }

    def geography(self) -> dict[str, DataFrame]:
        return {
            "region_opportunity": geography.compute_region_opportunity(
                self.orders, self.deliveries
            ),
            "top_districts": geography.get_top_districts(self.orders),
        }


def orders_by_customer(lines: DataFrame) -> DataFrame:
    """Run `aggregate_order_returns` partitioned by customer, so later customer aggregations shuffle one row each.

    Guest orders and orders with a hot customer key are partitioned by order ID to avoid skew. If an order ID is itself
    a hot key, the repartition is skipped so that lines are partially aggregated before any shuffle.
    """
    hot_keys = find_hot_keys(lines, ["order_id", "customer_id"], HOT_KEY_MIN_SHARE)
    non_hot_customer_id = when(
        ~col("customer_id").isin(hot_keys.get("customer_id", [])), col("customer_id")
    )
    keyed_lines = lines.withColumn("_home", coalesce(non_hot_customer_id, "order_id"))
    partitioned_lines = (
        keyed_lines if "order_id" in hot_keys else keyed_lines.repartition("_home")
    )
    return returns.aggregate_order_returns(
        partitioned_lines, *_CUSTOMER_COLUMNS, *_ORDER_COLUMNS, "_home"
    ).drop("_home")


def run_business_review(
    tables: Catalog, output: OutputFolder, prepared: OutputFolder | None = None
) -> DataFrame:
    """Write the output tables of all eight analyses and return the `impact_estimates` table.

    The master table is read from the export in `prepared` and repaired if needed. If there is no export, it is rebuilt
    from `tables`.
    """
    spark = tables.spark
    staging = OutputFolder(tables.spark)
    if prepared and prepared.has_export(MASTER):
        master = read_exported_master(prepared, tables, _USED_COLUMNS)
    else:
        log.info("found no exported master table; rebuilding it from the raw tables")
        master = build_master(tables, _USED_COLUMNS)

    def stage_sales() -> tuple[DataFrame, DataFrame]:
        # Sorting clusters repeated values for better compression. No analysis reads line-level gross profit.
        sort_columns = (*_CUSTOMER_COLUMNS, *_ORDER_COLUMNS, "order_id")
        sorted_lines = master.select(
            *sort_columns, *master.drop(*sort_columns, "gross_profit").columns
        ).sortWithinPartitions(*sort_columns)
        lines = staging.write("lines", sorted_lines)
        return lines, staging.write("orders", orders_by_customer(lines))

    def stage_deliveries() -> DataFrame:
        rated_deliveries = delivery.with_rating(
            delivery.get_deliveries_with_location(tables), tables["reviews"]
        )
        return staging.write(
            "deliveries",
            rated_deliveries.select(
                "order_id", "region", "days_to_deliver", "speed", "rating"
            ),
        )

    (lines, orders), deliveries = run_concurrently(spark, stage_sales, stage_deliveries)
    review = _Review(tables, lines, orders, deliveries)
    analyses = (
        review.promotions,
        review.returns,
        review.segments,
        review.channels,
        review.seasons,
        review.delivery,
        review.portfolio,
        review.geography,
    )
    analysis_outputs = map_concurrently(
        spark, lambda analysis: output.write_all(analysis()), analyses
    )
    results = {
        name: table
        for analysis_tables in analysis_outputs
        for name, table in analysis_tables.items()
    }
    revenue_per_day = orders.agg(
        amount_ratio(F.sum("net_revenue"), count_distinct("order_date"))
    ).first()[0]
    return output.write("impact_estimates", impact_estimates(results, revenue_per_day))


def impact_estimates(
    results: Mapping[str, DataFrame], revenue_per_day: float | None
) -> DataFrame:
    """Compute eight rough business impact estimates from the review's `results`. Undefined estimates are null."""

    def get_measure(label_column: str, label: str, measure: str) -> Column:
        return zeroifnull(as_double(value_where(col(label_column) == label, measure)))

    daily_revenue = double_literal(revenue_per_day)
    peak_index = F.max("seasonal_index").cast("decimal(28,3)")
    region_sort_key = when(
        isnotnull("revenue_per_customer"), struct("revenue_per_customer", "region")
    )
    spend_gap = F.max("revenue_per_customer") - F.min("revenue_per_customer")
    estimates = {
        "return_saving": (
            "returns_overview",
            AVOIDABLE_REFUND_RATE * sum_or_zero("refunds"),
        ),
        "win_back": (
            "rfm_segments",
            WIN_BACK_RATE * get_measure("segment", rfm.AT_RISK, "total_revenue"),
        ),
        "stockout_loss": (
            "stockout_seasonality",
            12 * daily_revenue * F.max("avg_stockout_days"),
        ),
        "stock_saving": ("stockout_seasonality", EXCESS_STOCK_DAYS * daily_revenue),
        "peak_top_up_pct": (
            "overall_seasonal_index",
            (100 * (peak_index - 1) + 50).cast("long"),
        ),
        "sla_gain": (
            "sla_impact",
            FAST_DELIVERY_RETURN_REDUCTION
            * get_measure("speed", delivery.VERY_LATE, "return_increase"),
        ),
        "dogs_saving": (
            "portfolio_summary",
            DOG_PRODUCT_SAVINGS_RATE
            * get_measure("portfolio_class", portfolio.DOGS, "total_revenue"),
        ),
        "region_uplift": (
            "region_opportunity",
            spend_gap * min_by("n_customers", region_sort_key),
        ),
    }
    return union_all(
        results[source].agg(
            lit(name).alias("estimate"), as_double(value).alias("value")
        )
        for name, (source, value) in estimates.items()
    )


def business_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Run the review on a folder of Parquet tables, using the master export in `prepared_dir` (default: `data_dir`).

    Raises `DataCheckError` if the master must be rebuilt and a source column for revenue, cost, profit, channel or
    region is missing.
    """
    prepared = OutputFolder(spark, prepared_dir or data_dir)
    if not prepared.has_export(MASTER):
        Catalog.as_stored(spark, data_dir).require_columns(_SOURCE_COLUMNS)
    return run_business_review(
        Catalog.from_parquet(spark, data_dir), OutputFolder(spark, output_dir), prepared
    )
