"""Incremental daily sales aggregation from a stream of order lines or batch loads of late-arriving orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.facts.lines import with_product, with_revenue
from ledgerloom.facts.rollups import (
    STORE_DAY,
    aggregate_revenue_by_day,
    aggregate_sales_by_day,
)
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.functions.numeric import sum_or_zero
from ledgerloom.operators.joins import filter_by_key_ranges
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.schemas import BIGINT, DATE, INT, MONEY_SUM, schema_of
from ledgerloom.sources.storage import cached
from ledgerloom.sources.upsert_table import UpsertTable, combine_by
from ledgerloom.streaming.job import StreamJob, deduplicate_stream


class DailySalesStream(StreamJob):
    """Aggregates incoming order lines into daily sales per store. Orders and products come from `tables`.

    An order's lines may span multiple micro-batches. To count each order only once, the stream also emits one
    marker row per order, in the batch where that order first appears.
    """

    SCHEMA = schema_of(
        store_id=BIGINT,
        order_date=DATE,
        daily_revenue=MONEY_SUM,
        daily_cogs=MONEY_SUM,
        total_units_sold=BIGINT,
        total_orders=BIGINT,
        promo_lines=BIGINT,
    )

    def __init__(self, lines: DataFrame, tables: Catalog, folder: str):
        super().__init__(tables.spark, folder)
        self.lines = lines
        self.tables = tables
        merge_fn = combine_by(
            STORE_DAY,
            **{name: F.sum for name in self.SCHEMA.names if name not in STORE_DAY},
        )
        self.table = UpsertTable(
            self.spark, f"{folder}/daily_sales", self.SCHEMA, merge_fn
        )

    def changes(self) -> DataFrame:
        new_orders = deduplicate_stream(self.lines.select("order_id")).withColumn(
            "n_orders", lit(1)
        )
        return self.lines.unionByName(new_orders, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = ("line_revenue", "line_cogs", "quantity", "n_orders")
        order_totals = (
            with_product(with_revenue(batch_df), self.tables)
            .groupBy("order_id")
            .agg(
                *(sum_or_zero(name).alias(name) for name in measures),
                F.sum("has_promo").alias("promo_lines"),
            )
        )
        with cached(order_totals):
            orders = filter_by_key_ranges(
                self.tables["shop_orders"], order_totals, "order_id"
            )
            self.table.apply(
                f"batch-{batch_id}", aggregate_sales_by_day(order_totals, orders)
            )

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.table.read())


class IncrementalRevenue:
    """Updates daily revenue from numbered loads of orders. A load may cover any date and adds to existing totals."""

    SCHEMA = schema_of(
        store_id=BIGINT,
        order_date=DATE,
        daily_revenue=MONEY_SUM,
        total_orders=BIGINT,
        first_load=INT,
        last_load=INT,
    )

    def __init__(self, tables: Catalog, folder: str):
        self.tables = tables
        merge_fn = combine_by(
            STORE_DAY,
            daily_revenue=F.sum,
            total_orders=F.sum,
            first_load=F.min,
            last_load=F.max,
        )
        self.table = UpsertTable(
            tables.spark, f"{folder}/revenue", self.SCHEMA, merge_fn
        )

    def apply_load(self, load_id: int, orders: DataFrame) -> bool:
        """Upsert revenue for `orders`, using their lines from the catalog. Return False if already applied."""
        lines = with_revenue(
            filter_by_key_ranges(self.tables["order_items"], orders, "order_id")
        )
        audit_columns = dict.fromkeys(("first_load", "last_load"), lit(load_id))
        return self.table.apply(
            f"load-{load_id}",
            aggregate_revenue_by_day(lines, orders).withColumns(audit_columns),
        )

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.table.read())
