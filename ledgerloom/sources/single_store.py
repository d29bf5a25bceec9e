"""Ingest CSV exports from a single-store retailer.

These exports have no store IDs, line numbers or load timestamps, use different file names, and keep payments in a
separate file. Columns are matched by name: extra columns are ignored and missing columns are filled with nulls.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from ledgerloom.errors import DataCheckError
from ledgerloom.operators.joins import join_aggregated_by_label
from ledgerloom.operators.ordering import with_position
from ledgerloom.session import map_concurrently
from ledgerloom.sources import csv_files, storage
from ledgerloom.sources.csv_files import RECORD_POSITION, REJECTED_RECORD
from ledgerloom.sources.loading import CsvLoad
from ledgerloom.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _SourceFile:
    """A table's source file name and its source-to-target column renames."""

    file: str
    renamed: dict[str, str] = field(default_factory=dict)


_SOURCES = {
    "shop_orders": _SourceFile("orders"),
    "order_items": _SourceFile("order_items"),
    "products": _SourceFile("products"),
    "shop_customers": _SourceFile("customers"),
    "zip_areas": _SourceFile("geography"),
    "promotions": _SourceFile("promotions"),
    "shipments": _SourceFile("shipments"),
    "product_returns": _SourceFile("returns"),
    "reviews": _SourceFile("reviews"),
    "inventory": _SourceFile(
        "inventory", {"year": "snapshot_year", "month": "snapshot_month"}
    ),
    "web_traffic": _SourceFile("web_traffic", {"date": "traffic_date"}),
    "daily_ledger": _SourceFile("sales", {"date": "ledger_date"}),
}


def read_single_store(spark: SparkSession, folder: str, store_id: int = 1) -> CsvLoad:
    """Load one store's CSV files from `folder` into the declared schemas. Tables with no source file are omitted.

    Records with a type mismatch in any field are rejected. Rejected payment records are reported under `payments`.
    """
    payments = _read_source(spark, folder, _SourceFile("payments"), "shop_orders")

    def load_table(name: str) -> DataFrame | None:
        records = _read_source(spark, folder, _SOURCES[name], name)
        if records is None:
            return None
        if name == "shop_orders":
            records = _with_payment(records, payments).withColumn(
                "loaded_at", col("order_date")
            )
        elif name == "order_items":
            records = _with_line_numbers(records)
        records = records.withColumn("store_id", lit(store_id))
        return records.select(
            *(_cast_column(records, column) for column in SCHEMAS[name]),
            REJECTED_RECORD,
        )

    tables = dict(zip(SCHEMAS, map_concurrently(spark, load_table, SCHEMAS))) | {
        "payments": payments
    }
    return CsvLoad(
        spark,
        {name: records for name, records in tables.items() if records is not None},
    )


def _read_source(
    spark: SparkSession, folder: str, source: _SourceFile, table: str
) -> DataFrame | None:
    """Read a source file with the target table's column names and types, or return None if the file is missing."""
    path = f"{folder}/{source.file}.csv"
    if not storage.exists(spark, path):
        return None
    column_types = {column.name: column.dataType for column in SCHEMAS[table]}
    column_types |= {
        header: column_types[name] for header, name in source.renamed.items()
    }
    records = csv_files.read_by_header(
        spark, path, column_types, with_place=table == "order_items"
    )
    return records.toDF(
        *(
            source.renamed.get(header, header)
            for header in map(str.lower, records.columns)
        )
    )


def _cast_column(df: DataFrame, column: StructField) -> Column:
    value = col(column.name) if column.name in df.columns else lit(None)
    return value.cast(column.dataType).alias(column.name)


def _with_payment(orders: DataFrame, payments: DataFrame | None) -> DataFrame:
    """Left-join payments to orders. Raises `DataCheckError` if an order's payments conflict, as there is no tiebreaker."""
    if payments is None:
        return orders
    distinct_payments = (
        csv_files.filter_accepted(payments)
        .select("order_id", "payment_value", "installments")
        .distinct()
    )
    distinct_payments = storage.store(distinct_payments)
    tagged_order_ids = distinct_payments.selectExpr(
        "order_id", "true AS is_payment"
    ).union(orders.selectExpr("order_id", "false"))
    payment_counts = tagged_order_ids.groupBy("order_id").agg(
        count_if("is_payment").alias("n_payments"),
        bool_and("is_payment").alias("is_unknown"),
    )
    conflicting_order_id, n_orphans = payment_counts.selectExpr(
        "min(order_id) FILTER (WHERE n_payments > 1)",
        "sum(n_payments) FILTER (WHERE is_unknown OR order_id IS NULL)",
    ).first()
    if conflicting_order_id is not None:
        n_payments = distinct_payments.filter(
            col("order_id") == conflicting_order_id
        ).count()
        raise DataCheckError(
            f"order {conflicting_order_id} has {n_payments} different payments"
        )
    if n_orphans:
        log.warning("%d payments belong to no order and are not imported", n_orphans)
    return orders.join(distinct_payments, "order_id", "left")


def _with_line_numbers(items: DataFrame) -> DataFrame:
    """Add a 1-based `line_seq` to each order's lines in source file order. Scales to arbitrarily large orders.

    Lines are numbered within each file split, then offset by the order's line count in preceding splits.
    """
    split = struct(f"{RECORD_POSITION}.file", f"{RECORD_POSITION}.start")
    row_index = col(f"{RECORD_POSITION}.row")
    items_with_position = items.withColumns({"_split": split, "_row": row_index}).drop(
        RECORD_POSITION
    )
    splits = with_position(
        items_with_position.select("_split").distinct(), ["_split"], "_split_no"
    )
    lines = join_aggregated_by_label(
        items_with_position, splits, "_split", F.min("_split_no").alias("_split_no")
    ).drop("_split")

    partition_keys = ["order_id", "_split_no"]
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy("_split_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, F.sum("count").over(preceding_window).alias("_shift"))
        .dropna()
    )
    line_number = row_number().over(
        Window.partitionBy(*partition_keys).orderBy("_row")
    ) + zeroifnull("_shift")
    return lines.join(offsets, partition_keys, "left").withColumn(
        "line_seq", when(isnotnull("order_id"), line_number)
    )
