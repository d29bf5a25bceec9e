from ledgerloom.facts.rollups import aggregate_by_product
from ledgerloom.operators.rows import literal_table
from tests.helpers import executed_plan, shuffled_columns


def test_distinct_orders_are_counted_separately_from_sums_including_null_keys(spark):
    rows = [
        (1, 7, None, 2, 0, True),
        (1, 7, None, 3, 1, False),
        (2, 7, None, 1, 0, False),
        (2, None, "a", 4, 0, True),
    ]
    schema = "order_id long, product_id long, category string, quantity int, has_promo int, is_returned boolean"
    products = aggregate_by_product(literal_table(spark, rows, schema), "category")
    order_shuffles = [
        columns for columns in shuffled_columns(products) if "order_id" in columns
    ]
    assert order_shuffles == [{"order_id", "product_id", "category"}]
    assert set(products.collect()) == {
        (7, None, 3, 1, 6, 2, 1),
        (None, "a", 1, 0, 4, 1, 1),
    }


def test_order_product_pairs_are_repartitioned_before_aggregation(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "23"})
    lines = spark.range(60).selectExpr(
        "id % 20 AS order_id", "id % 2 AS product_id", "0 has_promo", "true is_returned"
    )
    order_counts = aggregate_by_product(lines).select("product_id", "n_orders")
    plan_nodes = (
        executed_plan(order_counts).partition("== Initial Plan ==")[2].splitlines()
    )
    (shuffle_index,) = (
        index
        for index, node in enumerate(plan_nodes)
        if "Exchange" in node and "order_id" in node
    )
    assert "23), REPARTITION_BY_NUM" in plan_nodes[shuffle_index]
    assert not any("Aggregate" in node for node in plan_nodes[shuffle_index:])
    assert set(order_counts.collect()) == {(0, 10), (1, 10)}
