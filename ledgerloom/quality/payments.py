"""Audit a separately delivered payments file to check that each order has exactly one payment."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.quality.foreign_keys import ForeignKey, Key, audit_one_to_one
from ledgerloom.session import map_concurrently
from ledgerloom.sources import csv_files, storage
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import SCHEMAS

PAYMENT_KEY = ForeignKey(
    Key("payments", "order_id"), Key("orders", "order_id"), one_to_one=True
)


def audit_payments(spark: SparkSession, folder: str, output: OutputFolder) -> DataFrame:
    """Audit `payments.csv` against `orders.csv` in a folder, and write the one row as `payment_audit`.

    A missing file or column is reported as the status. Every record counts, and an unreadable order id is null.
    """
    column_types = {field.name: field.dataType for field in SCHEMAS["shop_orders"]}
    existing_names = [
        name
        for name in ("payments", "orders")
        if storage.exists(spark, f"{folder}/{name}.csv")
    ]
    raw_dfs = map_concurrently(
        spark,
        lambda name: csv_files.read_by_header(
            spark, f"{folder}/{name}.csv", column_types
        ),
        existing_names,
    )
    tables = {
        name: df.toDF(*map(str.lower, df.columns))
        for name, df in zip(existing_names, raw_dfs)
    }
    report = audit_one_to_one(spark, tables, PAYMENT_KEY).withColumnRenamed(
        "n_childless", "n_unpaid_orders"
    )
    return output.write("payment_audit", report)
