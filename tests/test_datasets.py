from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerloom.datasets import encoding, forecast_inputs, queries, splits
from ledgerloom.datasets.encoding import RobustScaler
from ledgerloom.operators.rows import literal_table
from ledgerloom.operators.series import Series
from ledgerloom.sources.storage import materialize
from tests.awkward import write_tables
from tests.comparison import assert_same_rows
from tests.helpers import as_dict, replace_tables, to_pandas


class TestLeakage:
    def test_forecast_features_exclude_current_and_future_revenue(self, awkward):
        ledger = awkward["daily_ledger"]
        cutoff = "DATE '2022-03-15'"
        perturbed_df = ledger.withColumn(
            "revenue", expr(f"if(ledger_date >= {cutoff}, revenue + 999, revenue)")
        )
        histories = map(
            forecast_inputs.sales_history,
            (awkward, replace_tables(awkward, daily_ledger=perturbed_df)),
        )
        before, after = (
            materialize(forecast_inputs.build_feature_matrix(history))
            for history in histories
        )
        assert_same_rows(
            *(
                df.where(f"order_date <= {cutoff}").drop("target_revenue")
                for df in (before, after)
            )
        )
        assert before.agg(F.sum("lag_1")).first() != after.agg(F.sum("lag_1")).first()

    def test_expected_traffic_excludes_dates_after_history_end(self, spark, tmp_path):
        bounce_rates = {
            date(2022, 11, 1): 0.25,
            date(2022, 12, 1): None,
            date(2023, 1, 2): 0.75,
        }
        tables = {
            "shop_orders": [
                (key, 1, day, *[None] * 9) for key, day in enumerate(bounce_rates)
            ],
            "order_items": [
                (key, 1, 1, 1, Decimal(1), None, None, None)
                for key in range(len(bounce_rates))
            ],
            "web_traffic": [
                (1, day, None, 10, rate, None) for day, rate in bounce_rates.items()
            ],
        }
        future_df = queries.future_covariates(spark, write_tables(tmp_path, tables))
        assert future_df.select("avg_bounce_rate").distinct().collect() == [(0.25,)]


def test_future_covariates_include_planned_promotions(awkward):
    history = forecast_inputs.sales_history(awkward)
    future_df = forecast_inputs.build_future_covariates(
        history, planned_promotions=awkward["promotions"]
    ).where("store_id = 1")
    active_promos = as_dict(
        future_df.where("n_active_promos > 0"), "forecast_date", "n_active_promos"
    )
    assert active_promos == {date(2023, 1, day): 1 for day in range(1, 11)}


def test_expanding_fold_sizes_for_fourteen_rows(spark):
    store_days = [
        (store, date(2020, 1, 1) + timedelta(index))
        for store, n in ((1, 14), (2, 5))
        for index in range(n)
    ]
    df = literal_table(spark, store_days, "store int, day date")
    folds = to_pandas(splits.assign_expanding_folds(df, Series(("store",), "day")))
    assert set(folds["store"]) == {1}
    sizes = folds.groupby(["fold_role", "fold"]).size()
    assert (sizes["train"].tolist(), sizes["val"].tolist()) == (
        [4, 6, 8, 10, 12],
        [2] * 5,
    )


class TestStratifiedFolds:

    def test_different_seeds_produce_different_folds(self, spark):
        df = spark.range(200).withColumn("label", col("id") % 2)
        folds_a, folds_b = (
            as_dict(
                splits.assign_stratified_folds(df, "id", "label", seed=seed),
                "id",
                "fold",
            )
            for seed in (1, 2)
        )
        assert folds_a != folds_b


class TestRobustScaler:

    def test_zero_iqr_uses_unit_scale_and_empty_fit_returns_null(self, spark):
        df = literal_table(spark, [(5,), (5,), (9,)], "x int")
        for fit_on, expected in (("x = 5", [0, 0, 4]), ("x = 0", [None] * 3)):
            scaler = RobustScaler.fit(df, ["x"], expr(fit_on))
            assert [row.x for row in scaler.transform(df).collect()] == expected


def test_imputes_nulls_with_training_median(spark):
    df = literal_table(spark, [(1.0,), (2.0,), (None,), (99.0,)], "x double")
    assert [
        row.x for row in encoding.fill_with_median(df, ["x"], col("x") < 9).collect()
    ] == [1, 2, 1.5, 99]


def test_one_hot_string_encoding_supports_high_cardinality(spark):
    df = spark.range(1_003).selectExpr("id", "nullif(lpad(id, 4, '0'), '1002') AS x")
    encoded = as_dict(
        encoding.one_hot_encode_as_string(df, "x", "flags", fit_on=col("id") <= 1_000),
        "id",
        "flags",
    )
    assert encoded == {
        n: "".join("01"[level == n] for level in range(1, 1_001)) for n in range(1_003)
    }
