"""Validate streaming order lines and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, lit
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions.labels import first_match
from ledgerloom.functions.money import line_revenue, cast_amounts_to_double
from ledgerloom.operators.joins import filter_by_key_ranges
from ledgerloom.operators.salting import join_lookup, salt_hot_keys
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.schemas import SCHEMAS, TEXT
from ledgerloom.sources.storage import cached
from ledgerloom.streaming.job import BatchLog, StreamJob, deduplicate_stream

ACCEPTED = "accepted"

_QUARANTINE_SCHEMA = StructType([*SCHEMAS["order_items"], StructField("outcome", TEXT)])


def with_outcome(lines: DataFrame, tables: Catalog) -> DataFrame:
    """Add an `outcome` column with the first validation rule each line fails, or "accepted" if it passes them all."""
    reference_keys = {
        "promo_id": tables["promotions"].select("promo_id"),
        "promo_id_2": tables["promotions"].select("promo_id"),
        "product_id": tables["products"].select("product_id"),
        "order_id": filter_by_key_ranges(
            tables["shop_orders"], lines, "order_id"
        ).select("order_id"),
    }
    joined_df = salt_hot_keys(lines, ["order_id", "product_id"])
    is_orphan = {}
    for column, keys_df in reference_keys.items():
        joined_df = join_lookup(
            joined_df,
            keys_df.toDF(column).withColumn(f"has_{column}", lit(True)),
            [column],
        )
        is_orphan[column] = isnotnull(column) & isnull(f"has_{column}")
    failure_conditions = {
        "bad_quantity": col("quantity") <= 0,
        "bad_price": col("unit_price") <= 0,
        "bad_discount": col("discount_amount") < 0,
        "unknown_order": is_orphan["order_id"],
        "unknown_product": is_orphan["product_id"],
        "unknown_promotion": is_orphan["promo_id"] | is_orphan["promo_id_2"],
    }
    return joined_df.select(
        *lines.columns, first_match(failure_conditions, ACCEPTED).alias("outcome")
    )


class LineQuarantineStream(StreamJob):
    """Deduplicates order lines, however late the duplicates arrive, and routes each to `clean` or `quarantine`."""

    def __init__(self, lines: DataFrame, tables: Catalog, folder: str):
        super().__init__(tables.spark, folder)
        self.lines = lines
        self.tables = tables
        self.clean = BatchLog(self.spark, f"{folder}/clean", SCHEMAS["order_items"])
        self.quarantine = BatchLog(
            self.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )

    def changes(self) -> DataFrame:
        return deduplicate_stream(self.lines)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("outcome") == ACCEPTED
        with cached(batch_df), cached(
            with_outcome(batch_df, self.tables)
        ) as validated_df:
            self.clean.append(validated_df.filter(is_accepted), batch_id)
            self.quarantine.append(validated_df.filter(~is_accepted), batch_id)

    def result(self) -> DataFrame:
        """Return the line count, distinct order count and revenue per outcome across both tables."""
        lines = (
            self.clean.read()
            .withColumn("outcome", lit(ACCEPTED))
            .unionByName(self.quarantine.read())
        )
        return cast_amounts_to_double(
            lines.groupBy("outcome").agg(
                count("*").alias("n_lines"),
                count_distinct("order_id").alias("n_orders"),
                F.sum(line_revenue()).alias("line_revenue"),
            )
        )
