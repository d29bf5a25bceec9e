from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, nullifzero, when

from ledgerloom.operators import joins, statistics
from ledgerloom.operators.neighbours import nearest_neighbours
from ledgerloom.operators.ordering import with_position, with_running_totals
from ledgerloom.operators.rows import (
    find_constant_columns,
    literal_table,
    seeded_sample,
)
from ledgerloom.operators.summaries import is_highest, is_lowest
from tests.helpers import as_dict, executed_plan, to_pandas


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so that a small sort still spans multiple range partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_positions_follow_sort_order_across_partitions(spark, many_ranges):
    df = spark.range(0, 5_000, 1, 5).withColumn(
        "tied", when(col("id") % 3 == 0, 0).otherwise(F.hash("id"))
    )
    numbered = to_pandas(with_position(df, [desc("tied"), "id"], "position"))
    assert numbered.sort_values(["tied", "id"], ascending=[False, True])[
        "position"
    ].tolist() == list(range(1, 5_001))


def test_running_totals_across_partitions(spark, many_ranges):
    df = spark.range(0, 3_000, 1, 4).withColumn("amount", nullifzero(F.hash("id") % 5))
    totals = to_pandas(with_running_totals(df, ["id"], {"so_far": "amount"}), "id")
    assert totals["so_far"].tolist() == totals["amount"].fillna(0).cumsum().tolist()


@pytest.mark.parametrize("block_rows", [16, 1_024])
def test_nearest_neighbours_match_brute_force(spark, many_ranges, block_rows):
    rng = np.random.default_rng(5)
    dispersed_vectors = rng.normal(size=(120, 4)) * [1e4, 10, 1, 1]
    tied_on_dominant_feature = np.column_stack(
        [np.full(60, 500.0), rng.normal(size=(60, 3))]
    )
    vectors = np.vstack(
        [
            dispersed_vectors,
            tied_on_dominant_feature,
            np.ones((90, 4)),
            [[1e9, 0, 0, 0]],
        ]
    )
    points = literal_table(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )

    actual = to_pandas(
        nearest_neighbours(points, 5, block_rows), "id", "neighbour_rank"
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    np.testing.assert_allclose(
        actual["distance"], np.sort(distances, axis=1)[:, :5].ravel()
    )
    np.testing.assert_allclose(
        actual["distance"], distances[actual["id"], actual["neighbour_id"]]
    )
    assert not actual.duplicated(["id", "neighbour_id"]).any()


def test_nearest_neighbours_have_high_recall_at_subquadratic_cost_on_uniform_data(
    spark,
):
    n_comparisons = {}
    for n_points in (4_000, 16_000):
        vectors = np.random.default_rng(0).random((n_points, 15))
        points = literal_table(
            spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
        )
        actual = to_pandas(
            nearest_neighbours(points, 5, block_rows=128), "id", "neighbour_rank"
        )
        fifth_nearest = np.sort(
            np.linalg.norm(vectors[:200, None] - vectors, axis=2), axis=1
        )[:, 5]
        assert (
            actual["distance"][:1000] <= fifth_nearest.repeat(5) + 1e-12
        ).mean() >= 0.9
        n_comparisons[n_points] = n_points * 128 * (actual["curve"].max() + 1)
    assert n_comparisons[16_000] < 4**1.5 * n_comparisons[4_000]


def test_key_range_filter_stays_selective_with_outlier_keys(spark):
    batch = spark.range(99_000, 100_000).union(spark.range(-50, 60_000, 20_000))
    assert (
        joins.filter_by_key_ranges(spark.range(-100, 100_000), batch, "id").count()
        == batch.count()
    )
    assert joins.filter_by_key_ranges(spark.range(10), batch.limit(0), "id").isEmpty()


def test_nearest_neighbours_return_fewer_than_k_for_small_input(spark):
    points = literal_table(
        spark, [(1, [0.0]), (2, [3.0])], "id bigint, vector array<double>"
    )
    assert as_dict(nearest_neighbours(points, 5), "id", "neighbour_id") == {1: 2, 2: 1}


def test_active_interval_bounds_are_inclusive(spark):
    january = [date(2022, 1, day) for day in range(1, 6)]
    spans = [
        (january[0], january[2]),
        (january[2], january[3]),
        (january[4], january[0]),
    ]
    days = literal_table(spark, zip(january), "day date")
    intervals = literal_table(spark, spans, "a date, b date")
    counts = joins.count_active_intervals(days, "day", intervals, "a", "b", "n")
    assert to_pandas(counts, "day")["n"].tolist() == [1, 1, 2, 1, 0]


@pytest.mark.parametrize(
    ("n_labels", "is_broadcast"), [(3, True), (joins.MAX_BROADCAST_LABELS + 1, False)]
)
def test_per_label_aggregates_are_broadcast_only_when_small(
    spark, configure, n_labels, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(2 * n_labels).withColumn("label", col("id") % n_labels)
    joined = joins.join_aggregated_by_label(df, df, "label", count("*").alias("n"))
    assert ("BroadcastHashJoin" in executed_plan(joined)) == is_broadcast
    assert joined.where("n = 2").count() == 2 * n_labels


def test_highest_and_lowest_flags_skip_nulls_and_break_ties_by_label(spark):
    rows = [
        ("g", "b", 2),
        ("g", "a", 2),
        ("g", "c", 1),
        ("g", "d", None),
        ("h", "e", None),
    ]
    flagged = literal_table(spark, rows, "part string, label string, x int").select(
        "label",
        is_highest("x", "label", within=["part"]).alias("highest"),
        is_lowest("x", "label", within=["part"]).alias("lowest"),
    )
    assert [row.label for row in flagged.where("highest").collect()] == ["a"]
    assert [row.label for row in flagged.where("lowest").collect()] == ["c"]


def test_seeded_sample_is_independent_of_partitioning(spark):
    baseline, repartitioned, reseeded = (
        as_dict(
            seeded_sample(spark.range(0, 500, 1, n_partitions), "id", 20, seed),
            "draw_no",
            "id",
        )
        for n_partitions, seed in ((1, 42), (7, 42), (7, 43))
    )
    assert sorted(baseline) == list(range(1, 21))
    assert baseline == repartitioned != reseeded


def test_constant_columns_have_exactly_one_distinct_non_null_value(spark):
    df = literal_table(
        spark, [(0, 0, None), (None, 1, None)], "one int, two int, none int"
    )
    assert find_constant_columns(df, ["one", "two", "none", "absent"]) == ["one"]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["0", "0.1", "0.1999", "0.2", "0.3"], [1, 2, 2]),
        (["7", "7"], [0, 0, 2]),
        ([], []),
    ],
)
def test_histogram_edges_are_exact(spark, values, expected):
    df = literal_table(
        spark, [(Decimal(value),) for value in values], "x decimal(18,4)"
    )
    assert (
        to_pandas(statistics.histogram(df, "x", 3), "bin_no")["n_rows"].tolist()
        == expected
    )


def test_correlation_uses_complete_pairs_and_handles_constant_columns(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, None, 0.1),
        (3.0, 5.0, 0.1),
        (None, 1.0, 0.1),
        (7.0, 4.0, 0.1),
    ]
    df = literal_table(spark, rows, "a double, b double, c double").repartition(3)
    matrix = to_pandas(statistics.correlation_matrix(df, "abc")).pivot(
        index="measure_a", columns="measure_b"
    )
    np.testing.assert_allclose(
        matrix["correlation"].iloc[:2, :2], to_pandas(df)[["a", "b"]].corr()
    )
    assert matrix["correlation", "c"].isna().all()
    assert matrix["n_pairs"].to_numpy().tolist() == [[4, 3, 4], [3, 4, 4], [4, 4, 5]]
