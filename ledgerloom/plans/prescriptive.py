"""Prescriptive review job: six decision-support analyses, each with one headline finding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, datediff, isnull, lit

from ledgerloom.analytics import delivery, inventory, promotions
from ledgerloom.analytics.payments import ConsumerPayments
from ledgerloom.facts.master import build_master, export_master
from ledgerloom.facts.repair import read_exported_master
from ledgerloom.facts.rollups import aggregate_by_keys
from ledgerloom.operators.rows import union_all
from ledgerloom.plans.headlines import top_row_headline, aggregate_headline
from ledgerloom.session import run_concurrently
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder

_CONTEXT_COLUMNS = (
    "order_id",
    "category",
    "age_group",
    "region",
    "ship_date",
    "delivery_date",
    "has_promo",
)
_MEASURES = ("quantity", "line_revenue", "net_revenue", "gross_profit")


def run_prescriptive_review(
    tables: Catalog, output: OutputFolder, prepared: OutputFolder
) -> DataFrame:
    """Run the six analyses using the master table exported to `prepared`, write their tables and return `findings`."""
    spark = tables.spark
    lines_df = OutputFolder(spark).write(
        "lines", read_exported_master(prepared, tables, _CONTEXT_COLUMNS + _MEASURES)
    )

    def find_best_promo_lift() -> DataFrame:
        report_df = promotions.compute_promo_cannibalization(
            aggregate_by_keys(lines_df, "category", "has_promo", isnull("gross_profit"))
        )
        return top_row_headline(
            output.write("promo_cannibalization", report_df),
            "category",
            "revenue_lift_pct",
        )

    def find_slowest_region() -> DataFrame:
        # The master table records 0 days for undelivered orders, so derive transit time from the dates.
        transit_days = datediff("delivery_date", "ship_date").alias("days_to_deliver")
        report_df = delivery.compare_regional_delivery_times(
            lines_df.select("order_id", "region", transit_days).distinct()
        )
        gap_days = col("median_days") - col("overall_median_days")
        return top_row_headline(
            output.write("delivery_gap", report_df), "region", gap_days
        )

    def count_dead_stock() -> DataFrame:
        dead_stock_df = inventory.flag_dead_stock(
            tables["inventory"], tables["products"]
        ).filter("is_zombie")
        return aggregate_headline(
            output.write("zombie_products", dead_stock_df), count("*")
        )

    def compute_free_shipping_threshold() -> DataFrame:
        payments = ConsumerPayments(tables["shop_orders"])
        output.write("cart_value_histogram", payments.histogram())
        return aggregate_headline(
            output.write("free_shipping_threshold", payments.free_shipping_threshold()),
            F.max("threshold"),
        )

    def find_best_gmroi() -> DataFrame:
        plan_df = output.write(
            "inventory_plan",
            inventory.build_inventory_plan(tables["inventory"], tables["products"]),
        )
        return top_row_headline(
            output.write("category_gmroi", inventory.compute_category_gmroi(plan_df)),
            "category",
            "avg_gmroi",
        )

    def find_top_discount_target() -> DataFrame:
        report_df = output.write(
            "discount_targets",
            promotions.rank_discount_targets(
                aggregate_by_keys(lines_df, "age_group", "region")
            ),
        )
        return top_row_headline(
            report_df,
            concat_ws("/", "age_group", "region"),
            "target_score",
            "target_rank",
        )

    analyses = {
        "best_promo_lift": find_best_promo_lift,
        "slowest_region": find_slowest_region,
        "zombie_products": count_dead_stock,
        "free_shipping": compute_free_shipping_threshold,
        "best_gmroi": find_best_gmroi,
        "top_discount_target": find_top_discount_target,
    }
    headlines = zip(analyses, run_concurrently(spark, *analyses.values()))
    return output.write(
        "findings",
        union_all(df.select(lit(name).alias("finding"), "*") for name, df in headlines),
    )


def prescriptive_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Run the review on the Parquet tables in `data_dir`. Without `prepared_dir`, build and export the master first."""
    tables = Catalog.from_parquet(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    if prepared_dir is None:
        export_master(build_master(tables), tables["order_items"], output)
    return run_prescriptive_review(
        tables, output, OutputFolder(spark, prepared_dir or output.path)
    )
