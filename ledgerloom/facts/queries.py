"""Queries that build fact tables from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.facts import rollups
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder

MAIN_COLUMNS = (
    "order_id",
    "line_seq",
    "product_id",
    "store_id",
    "order_date",
    "customer_id",
    "category",
    "acquisition_channel",
    "region",
    "promo_type_p1",
    "promo_type_p2",
    "avg_stock_on_hand",
    "days_to_deliver",
    "shipping_fee",
    "refund_amount",
    "line_revenue",
    "line_cogs",
    "gross_profit",
    "net_revenue",
    "net_profit",
    "is_returned",
)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, cost, units and order counts per store, excluding cancelled orders."""
    return cast_amounts_to_double(
        rollups.daily_sales(Catalog.from_parquet(spark, data_dir))
    )
