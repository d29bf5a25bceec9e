"""Report answering the ten recurring business questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.analytics import customers, payments, portfolio, returns
from ledgerloom.facts.lines import with_place
from ledgerloom.facts.rollups import order_facts, reaggregate
from ledgerloom.functions.labels import UNKNOWN
from ledgerloom.functions.numeric import percent
from ledgerloom.operators.rows import union_all
from ledgerloom.plans.headlines import top_row_headline, aggregate_headline
from ledgerloom.session import map_concurrently
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.storage import materialize


def answer_business_questions(
    tables: Catalog, category: str = "Streetwear"
) -> DataFrame:
    """Return one row per `question_no` and `question`, with its `answer` and `value` (null if no row qualifies).

    Summaries shared by several questions are materialized once, when this function is called.
    """
    orders_df = tables["shop_orders"]
    products_df = tables["products"]
    shared_dfs = (
        portfolio.aggregate_units_sold(tables["order_items"]),
        payments.compute_payment_mix(orders_df),
    )
    sales_df, payment_mix_df = map_concurrently(tables.spark, materialize, shared_dfs)
    reasons_df = returns.summarize_return_reasons(
        tables["product_returns"], products_df
    )
    traffic_df = customers.summarize_traffic_quality(tables["web_traffic"])
    regions_df = reaggregate(
        with_place(reaggregate(order_facts(tables), "zip"), tables), "region"
    )
    # Only return record counts are needed, so skip joining order lines to refunds.
    sales_null_refunds_df = sales_df.withColumn(
        "refunded_lines", lit(None).cast("long")
    )
    size_returns_df = returns.compute_line_return_rates(
        sales_null_refunds_df, tables["product_returns"], products_df
    ).filter("dimension = 'size'")
    answers = {
        "How many days usually pass between a repeat customer's orders?": aggregate_headline(
            customers.compute_median_order_gap(orders_df), F.max("median_gap_days")
        ),
        "Which product segment has the best list margin?": top_row_headline(
            portfolio.compute_segment_mix_margin(products_df, sales_df),
            "segment",
            "avg_margin",
        ),
        f"Why are {category} products most often returned?": top_row_headline(
            reasons_df.filter(~col("is_total") & (col("category") == category)),
            "return_reason",
            "n_records",
        ),
        "Which traffic source bounces least?": top_row_headline(
            traffic_df.filter("is_lowest_bounce"), "traffic_source", "avg_bounce_rate"
        ),
        "What percent of order lines name a promotion?": aggregate_headline(
            sales_df, percent(F.sum("promo_lines"), F.sum("n_lines"))
        ),
        "Which age group orders most often?": top_row_headline(
            customers.compute_orders_per_customer(orders_df, tables["shop_customers"]),
            "age_group",
            "orders_per_customer",
        ),
        "Which region brings the most revenue?": top_row_headline(
            regions_df.filter(col("region") != UNKNOWN), "region", "net_revenue"
        ),
        "How are cancelled orders most often paid?": top_row_headline(
            payment_mix_df.filter(col("question") == payments.CANCELLED_METHOD),
            "label",
            "n_orders",
        ),
        "Which size is returned most often?": top_row_headline(
            size_returns_df,
            "label",
            "records_per_line",
            -col("records_per_line"),
            "sort_order",
        ),
        "Which instalment plan has the highest mean payment?": top_row_headline(
            payment_mix_df.filter(col("question") == payments.INSTALLMENTS),
            "label",
            "avg_payment",
        ),
    }
    answer_dfs = (
        df.select(lit(number), lit(text), "*")
        for number, (text, df) in enumerate(answers.items(), 1)
    )
    return union_all(
        df.toDF("question_no", "question", "answer", "value") for df in answer_dfs
    )


def business_questions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the ten business questions from the Parquet tables in `data_dir`, keyed by question number."""
    return answer_business_questions(Catalog.from_parquet(spark, data_dir)).drop(
        "question"
    )
