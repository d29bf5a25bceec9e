"""Payment methods, cart values and the free-shipping threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.functions.money import mean_amount, cast_amounts_to_double
from ledgerloom.functions.numeric import as_double, double_literal, sum_or_zero
from ledgerloom.operators.quantiles import exact_quantile
from ledgerloom.operators.rows import stack
from ledgerloom.operators.statistics import histogram
from ledgerloom.operators.summaries import is_highest

CANCELLED_METHOD = "cancelled_method"
INSTALLMENTS = "installments"


def compute_payment_mix(shop_orders: DataFrame) -> DataFrame:
    """Aggregate cancelled orders by payment method and all orders by installment count.

    `is_top` flags the method with the most cancellations and the installment count with the highest mean payment.
    """
    labels = {
        CANCELLED_METHOD: when(
            col("order_status") == "cancelled", col("payment_method")
        ),
        INSTALLMENTS: col("installments").cast("string"),
    }
    groups = (
        shop_orders.select(
            stack({"question": name, "label": label} for name, label in labels.items()),
            "payment_value",
        )
        .filter(isnotnull("label"))
        .groupBy("question", "label")
        .agg(
            count("*").alias("n_orders"),
            mean_amount("payment_value").alias("avg_payment"),
        )
    )
    rank_metric = when(col("question") == CANCELLED_METHOD, col("n_orders")).otherwise(
        col("avg_payment")
    )
    return groups.withColumn(
        "is_top", is_highest(rank_metric, "label", within=["question"])
    )


class ConsumerPayments:
    """Payments strictly below an upper quantile cutoff, which excludes bulk purchases that would skew the results."""

    def __init__(self, shop_orders: DataFrame, quantile: float = 0.95):
        self.cutoff = exact_quantile(shop_orders, "payment_value", quantile)
        is_consumer = as_double("payment_value") < double_literal(self.cutoff)
        self.payments = shop_orders.select("payment_value").filter(is_consumer)

    def histogram(self, n_bins: int = 50) -> DataFrame:
        """Count orders in `n_bins` equal-width bins of cart value."""
        return histogram(self.payments, "payment_value", n_bins).withColumnRenamed(
            "n_rows", "n_orders"
        )

    def free_shipping_threshold(self, uplift: Decimal = Decimal("1.15")) -> DataFrame:
        """Return one row with a threshold just above the modal cart value, to encourage buyers to add an item.

        Cart values are rounded half-even to the nearest ten. Ties for the mode resolve to the lowest value.
        """
        frequencies = self.payments.groupBy(
            bround("payment_value", -1).alias("cart")
        ).count()
        modal_value = F.min(struct((-col("count")).alias("rarity"), "cart"))["cart"]
        return cast_amounts_to_double(
            frequencies.agg(
                double_literal(self.cutoff).alias("cutoff"),
                sum_or_zero("count").alias("n_kept"),
                modal_value.alias("modal_value"),
                zeroifnull(F.max("count")).alias("n_modal"),
                (modal_value * lit(uplift)).alias("threshold"),
            )
        )
