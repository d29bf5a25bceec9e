"""Test physical plan properties that matter on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerloom.analytics import queries as analytics
from ledgerloom.datasets import queries as datasets
from ledgerloom.facts.lines import net_lines, shipments, with_place, with_product
from ledgerloom.facts.rollups import (
    daily_sales,
    order_facts,
    aggregate_by_product,
    product_facts,
)
from ledgerloom.forecasting import queries as forecasting
from ledgerloom.operators import salting
from ledgerloom.sources.outputs import OutputFolder
from tests.comparison import assert_same_rows
from tests.helpers import executed_plan, replace_tables

# Simulate a large cluster on test-sized data: disable auto-broadcast and lower the skew threshold to a few kilobytes.
CLUSTER_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def hot_tables(spark, awkward, configure):
    """Return skewed tables in which a third of the order lines share one order ID and product ID."""
    configure(CLUSTER_SPARK_CONF)
    skewed_key = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    lines = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("order_id"),
        F.hash("id").alias("line_seq"),
        skewed_key.alias("product_id"),
        lit(1).alias("quantity"),
        F.abs(F.hash("id")).cast("decimal(18,4)").alias("unit_price"),
    )
    return replace_tables(awkward, order_items=lines.to(awkward["order_items"].schema))


@pytest.mark.parametrize(
    "build",
    [
        net_lines,
        lambda tables: aggregate_by_product(net_lines(tables)),
        lambda tables: salting.join_lookup(
            tables["order_items"], shipments(tables), ["order_id"]
        ),
        lambda tables: with_place(
            tables["order_items"].withColumn("zip", col("order_id").cast("string")),
            tables,
        ),
    ],
    ids=["refunds", "refunds_then_the_same_keys", "shipments", "places"],
)
def test_aqe_splits_skewed_partitions_in_joins_with_aggregates(hot_tables, build):
    joined = build(hot_tables)
    assert "skew=true" in executed_plan(joined.agg(F.max(xxhash64(*joined.columns))))


class TestDuplicateRowSkew:
    @pytest.fixture
    def flooded(self, spark, awkward, configure):
        """Add 20,000 duplicates of one returned order line, spread across 16 files."""
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.files.maxPartitionBytes": "1m",
            }
        )
        lines = awkward["order_items"]
        returned_line = lines.join(
            awkward["product_returns"], ["order_id", "product_id"], "left_semi"
        ).limit(1)
        duplicates = returned_line.withColumn(
            "copy", explode(sequence(lit(1), lit(20_000)))
        ).drop("copy")
        stored = OutputFolder(spark).write(
            "order_items", lines.unionByName(duplicates).repartition(16)
        )
        return replace_tables(awkward, order_items=stored)

    @pytest.mark.parametrize("build", [daily_sales, order_facts, product_facts])
    def test_salting_preserves_results(self, flooded, monkeypatch, build):
        unsalted = build(flooded)
        monkeypatch.setattr(salting, "MIN_BYTES", 0)
        salted_tables = replace_tables(flooded)
        assert salting.SALT in net_lines(salted_tables).columns
        assert_same_rows(build(salted_tables), unsalted)

    def test_salting_spreads_duplicates_across_partitions_without_aqe(
        self, flooded, monkeypatch, configure
    ):
        configure(
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16",
            }
        )
        monkeypatch.setattr(salting, "MIN_BYTES", 0)
        for joined in (net_lines(flooded), with_product(net_lines(flooded), flooded)):
            partition_stats = joined.groupBy(spark_partition_id()).agg(
                count("net_revenue"), F.max(joined.columns[-1])
            )
            assert max(row[1] for row in partition_stats.collect()) < 8_000

    def test_table_without_skew_is_not_salted(self, sample, monkeypatch):
        monkeypatch.setattr(salting, "MIN_BYTES", 0)
        monkeypatch.setattr(salting, "task_slots", lambda _: 8)
        assert salting.SALT not in net_lines(replace_tables(sample)).columns


@pytest.mark.parametrize("query", [analytics.rfm_scores])
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    expected = result.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected, tolerance=0)


@pytest.mark.parametrize(
    "query",
    [
        analytics.rfm_scores,
        analytics.product_portfolio,
        analytics.zombie_products,
        datasets.daily_dataset,
    ],
)
def test_results_do_not_depend_on_partitioning_or_join_strategy(
    spark, awkward_dir, configure, query
):
    expected = query(spark, awkward_dir).toArrow()
    configure(CLUSTER_SPARK_CONF)
    assert_same_rows(query(spark, awkward_dir), expected)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(forecasting.naive_forecast_metrics(spark, awkward_dir))
    assert "LessThanOrEqual(ledger_date,2022-06-30)" in plan
    assert (
        "ReadSchema: struct<store_id:bigint,ledger_date:date,revenue:decimal(18,4)>"
        in plan
    )
