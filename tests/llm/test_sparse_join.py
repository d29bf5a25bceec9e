from pyspark.sql.functions import col, lit, nullif

from ledgerloom.llm import sparse_join
from tests.comparison import assert_same_rows


def test_sparse_joins_match_builtin_joins_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(sparse_join, "_BUCKETS", 2)
    left_df = spark.range(100_000).select(
        nullif("id", lit(7)).alias("k"), (col("id") % 5).alias("own")
    )
    right_df = spark.range(0, 150_000, 3).select(
        col("id").alias("k"), lit(1).alias("found")
    )
    assert_same_rows(
        sparse_join.sparse_left_join(left_df, right_df, "k"),
        left_df.join(right_df, "k", "left"),
    )
    assert_same_rows(
        sparse_join.join_matching(left_df, right_df, "k"), left_df.join(right_df, "k")
    )
    assert_same_rows(
        sparse_join.sparse_anti_join(left_df, right_df, "k"),
        left_df.join(right_df, "k", "left_anti"),
    )


def test_join_prefilter_has_few_false_positives(spark):
    candidates_df, unmatched_df = sparse_join._split(
        spark.range(100_000), spark.range(1000), "id"
    )
    assert (
        1000 <= candidates_df.count() < 1020
        and candidates_df.count() + unmatched_df.count() == 100_000
    )
