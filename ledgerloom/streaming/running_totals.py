"""Running aggregates per customer and product. State lives in the output tables, so no Spark state store is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, when

from ledgerloom.analytics.inventory import DAYS_PER_SNAPSHOT, latest_snapshot
from ledgerloom.analytics.rfm import is_fulfilled
from ledgerloom.datasets.products import runs_out
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.functions.numeric import ratio, sum_or_zero
from ledgerloom.sources.schemas import BIGINT, DATE, MONEY_SUM, schema_of
from ledgerloom.sources.upsert_table import UpsertTable, combine_by
from ledgerloom.streaming.job import StreamJob


class CustomerActivityStream(StreamJob):
    """Tracks each customer's fulfilled orders: first and last order date, order count and total paid."""

    SCHEMA = schema_of(
        customer_id=BIGINT,
        first_order_date=DATE,
        last_order_date=DATE,
        frequency=BIGINT,
        total_paid=MONEY_SUM,
        last_seen_date=DATE,
    )

    def __init__(self, orders: DataFrame, folder: str):
        super().__init__(orders.sparkSession, folder)
        self.orders = orders
        merge_fn = combine_by(
            ["customer_id"],
            first_order_date=F.min,
            last_order_date=F.max,
            frequency=F.sum,
            total_paid=F.sum,
            last_seen_date=F.max,
        )
        self.table = UpsertTable(
            self.spark, f"{folder}/customers", self.SCHEMA, merge_fn
        )

    def changes(self) -> DataFrame:
        return self.orders.select(
            "customer_id", "order_date", "order_status", "payment_value"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert customer activity.

        `last_seen_date` includes guest and unfulfilled orders, because any order advances the as-of date for recency.
        """
        fulfilled = is_fulfilled("order_status")
        activity = batch_df.groupBy("customer_id").agg(
            F.min(when(fulfilled, col("order_date"))).alias("first_order_date"),
            F.max(when(fulfilled, col("order_date"))).alias("last_order_date"),
            count_if(fulfilled).alias("frequency"),
            sum_or_zero(when(fulfilled, col("payment_value"))).alias("total_paid"),
            F.max("order_date").alias("last_seen_date"),
        )
        self.table.apply(f"batch-{batch_id}", activity)

    def result(self) -> DataFrame:
        """Return customer activity. Recency is computed on read, as storing it would update every row in each batch."""
        activity = self.table.read()
        as_of_date = activity.agg(F.max("last_seen_date")).scalar()
        active_customers = activity.filter(
            isnotnull("customer_id") & (col("frequency") > 0)
        )
        return cast_amounts_to_double(
            active_customers.withColumn(
                "recency_days", datediff(as_of_date, "last_order_date")
            ).drop("last_seen_date")
        )


class LatestStockStream(StreamJob):
    """Tracks each product's current stock and sales velocity, and flags the risk of a stockout within 30 days."""

    SCHEMA = schema_of(
        product_id=BIGINT,
        latest=schema_of(snapshot_date=DATE, stock_on_hand=BIGINT),
        n_snapshots=BIGINT,
        units_sold=BIGINT,
    )

    def __init__(self, snapshots: DataFrame, folder: str):
        super().__init__(snapshots.sparkSession, folder)
        self.snapshots = snapshots
        merge_fn = combine_by(
            ["product_id"], latest=F.max, n_snapshots=F.sum, units_sold=F.sum
        )
        self.table = UpsertTable(self.spark, f"{folder}/stock", self.SCHEMA, merge_fn)

    def changes(self) -> DataFrame:
        return self.snapshots.select(
            "product_id", "snapshot_date", "stock_on_hand", "units_sold"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert stock per product, selecting the latest snapshot by snapshot date rather than arrival order."""
        stock = batch_df.groupBy("product_id").agg(
            latest_snapshot().alias("latest"),
            count("*").alias("n_snapshots"),
            F.sum("units_sold").alias("units_sold"),
        )
        self.table.apply(f"batch-{batch_id}", stock)

    def result(self) -> DataFrame:
        monthly_units = ratio("units_sold", "n_snapshots")
        return self.table.read().select(
            "product_id",
            "latest.*",
            "n_snapshots",
            (monthly_units / DAYS_PER_SNAPSHOT).alias("daily_velocity"),
            runs_out(col("latest.stock_on_hand"), monthly_units).alias("at_risk"),
        )
