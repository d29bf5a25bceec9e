"""Match streaming orders with their shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when

from ledgerloom.analytics.delivery import classify_delivery_speed
from ledgerloom.sources.schemas import BIGINT, DATE, INT, TEXT, schema_of
from ledgerloom.streaming.job import BatchLog, StreamJob, batch_time


class FulfilmentStream(StreamJob):
    """Writes each order once, with its delivery speed, as soon as both the order and its shipment have arrived.

    The streams are unioned and aggregated by order instead of using a stream-stream join. This keeps a single small
    state row per order, and partial aggregation merges duplicate shipment rows before the shuffle.
    """

    SCHEMA = schema_of(
        order_id=BIGINT,
        store_id=BIGINT,
        order_date=DATE,
        days_to_ship=INT,
        days_to_deliver=INT,
        speed=TEXT,
    )

    def __init__(self, orders: DataFrame, shipments: DataFrame, folder: str):
        super().__init__(orders.sparkSession, folder)
        self.orders = orders
        self.shipments = shipments
        self.table = BatchLog(self.spark, f"{folder}/fulfilment", self.SCHEMA)

    def changes(self) -> DataFrame:
        orders = self.orders.select(
            "order_id", "store_id", "order_date", batch_time().alias("order_seen")
        )
        shipments = self.shipments.select(
            "order_id",
            "ship_date",
            "delivery_date",
            batch_time().alias("shipment_seen"),
        )
        matched_df = (
            orders.unionByName(shipments, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("store_id", "order_date", "ship_date", "delivery_date")
                ),
                *(F.min(name).alias(name) for name in ("order_seen", "shipment_seen")),
                F.max(coalesce("order_seen", "shipment_seen")).alias("last_seen"),
            )
            .dropna(subset=["order_seen", "shipment_seen"])
        )
        transit_days = datediff("delivery_date", "ship_date")
        return matched_df.filter(
            greatest("order_seen", "shipment_seen") == col("last_seen")
        ).withColumns(
            {
                "days_to_ship": datediff("ship_date", "order_date"),
                "days_to_deliver": transit_days,
                "speed": coalesce(
                    classify_delivery_speed(transit_days),
                    when(transit_days.isNull(), "open"),
                    lit("anomaly"),
                ),
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
