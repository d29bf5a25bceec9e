import re

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from ledgerloom.analytics.returns import aggregate_order_returns
from ledgerloom.operators.rows import literal_table
from ledgerloom.plans.review import orders_by_customer
from tests.comparison import assert_same_rows
from tests.helpers import executed_plan


def test_orders_are_sorted_by_label_before_shuffle(spark):
    rows = [
        (1, 2, "East", "b", 0, 0, 5),
        (1, 1, "East", "a", 1, 3, 4),
        (2, 1, None, None, 0, 0, 7),
    ]
    schema = (
        "order_id long, line_seq int, region string, category string, "
        "return_quantity long, refund_amount long, net_revenue long"
    )
    orders = aggregate_order_returns(literal_table(spark, rows, schema), "region")
    assert set(re.findall(r"Sort \[(\w+)#", executed_plan(orders))) == {"region"}
    assert set(orders.collect()) == {
        (1, "East", True, 3, 9, 2, "a"),
        (2, None, False, 0, 7, 1, None),
    }


@pytest.mark.parametrize("order", ["id div 2", "if(id < 5000, 0, id div 2)"])
def test_orders_are_colocated_by_customer_except_for_skewed_keys(
    spark, configure, order
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    labels = (
        "acquisition_channel",
        "gender",
        "age_group",
        "status_as_entered",
        "region",
        "district",
        "order_date",
    )
    numeric_columns = ("line_seq", "return_quantity", "refund_amount", "net_revenue")
    customer_id = expr(
        "CASE WHEN order_id < 4000 THEN -1 WHEN order_id >= 6000 THEN order_id div 4 END"
    )
    lines = (
        spark.range(30_000)
        .withColumn("order_id", expr(order))
        .withColumn("customer_id", customer_id)
    )
    lines = lines.withColumns(
        dict.fromkeys(labels, lit("x")) | dict.fromkeys(numeric_columns, col("id") % 7)
    )
    orders = orders_by_customer(lines)
    assert_same_rows(
        orders,
        aggregate_order_returns(lines, *labels, "customer_id").select(*orders.columns),
    )
    if order == "id div 2":
        partition_counts = (
            orders.select("customer_id", spark_partition_id())
            .distinct()
            .groupBy("customer_id")
            .count()
        )
        assert {
            row.customer_id for row in partition_counts.filter("count > 1").collect()
        } == {-1, None}
