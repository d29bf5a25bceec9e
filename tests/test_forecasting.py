from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ledgerloom import Catalog
from ledgerloom.datasets.forecast_inputs import build_feature_matrix, sales_history
from ledgerloom.datasets.queries import daily_dataset
from ledgerloom.datasets.splits import split_chronologically
from ledgerloom.forecasting import baseline, holdout, queries
from ledgerloom.functions.calendar import list_event_days
from ledgerloom.models.training import BoostingConfig
from ledgerloom.operators.rows import literal_table
from ledgerloom.settings import TIMELINE
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.storage import materialize
from tests.awkward import days_between
from tests.comparison import assert_same_rows
from tests.helpers import as_dict, read_csv_folder, to_pandas

DAYS = days_between(date(2018, 1, 1), date(2022, 12, 31))
SMALL_BOOSTING_CONFIG = BoostingConfig(
    n_trees=3,
    max_depth=3,
    learning_rate=0.1,
    row_sample=0.8,
    column_sample=0.8,
    min_leaf_rows=10,
)
FAST_BOOSTING_CONFIG = replace(SMALL_BOOSTING_CONFIG, n_trees=5, learning_rate=0.5)


def total_absolute_error(actual, predicted):
    return (actual - predicted).abs().sum()


def make_synthetic_series(scale, seed):
    """Generate a piecewise linear trend with yearly and weekly seasonality, a November 11 spike and 2% noise."""
    t = np.arange(len(DAYS))
    components = pd.DataFrame(
        {
            "trend": scale * (1 + t / 1000 - np.maximum(t - 800, 0) / 800),
            "seasonal": 0.3 * np.sin(2 * np.pi * t / 365.25)
            + 0.1 * np.cos(2 * np.pi * t / 7),
            "holiday": [0.8 * ((day.month, day.day) == (11, 11)) for day in DAYS],
        }
    )
    noise = np.random.default_rng(seed).normal(0, 0.02, len(t))
    return components.assign(
        y=components["trend"]
        * (1 + components["seasonal"] + components["holiday"] + noise)
    )


@pytest.fixture(scope="module")
def promoted_matrix(spark):
    """Build a feature matrix for two stores of very different scale, with a 30% uplift on random promotion days."""
    promo_mask = np.random.default_rng(0).random(len(DAYS)) < 0.3
    records = [
        (store, day, float(y * (1 + 0.3 * promo)), int(promo), 100, 0.5)
        for store, scale in ((1, 1e3), (2, 1e6))
        for day, y, promo in zip(
            DAYS, make_synthetic_series(scale, store)["y"], promo_mask
        )
    ]
    schema = (
        "store_id long, order_date date, target_revenue double, "
        "n_active_promos long, total_sessions long, avg_bounce_rate double"
    )
    return materialize(build_feature_matrix(literal_table(spark, records, schema)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_prediction_interval_coverage_is_close_to_nominal(spark, sample_dir, size):
    ledger = Catalog.from_parquet(spark, str(Path(sample_dir).with_name(size)))[
        "daily_ledger"
    ]
    assert (
        baseline.forecast_with_intervals(ledger)
        .where("revenue_low IS NULL OR revenue_high IS NULL")
        .isEmpty()
    )
    intervals_df = baseline.forecast_with_intervals(
        ledger, TIMELINE.ending_on(date(2020, 12, 31))
    )
    actual_df = ledger.selectExpr(
        "store_id", "ledger_date AS forecast_date", "double(revenue) AS actual"
    )
    backtest = to_pandas(intervals_df.join(actual_df, ["store_id", "forecast_date"]))
    assert (
        backtest["revenue"]
        .between(backtest["revenue_low"], backtest["revenue_high"])
        .all()
    )
    assert (
        0.7
        < backtest["actual"]
        .between(backtest["revenue_low"], backtest["revenue_high"])
        .mean()
        < 0.9
    )


class TestHoldout:
    def test_outperforms_naive_baseline_and_writes_metrics(
        self, spark, sample_dir, tmp_path
    ):
        forecast = to_pandas(
            queries.holdout_forecast_run(
                spark, sample_dir, str(tmp_path), FAST_BOOSTING_CONFIG
            )
        )
        actual = forecast["actual_revenue"]
        output = OutputFolder(spark, str(tmp_path))
        assert total_absolute_error(
            actual, forecast["predicted_revenue"]
        ) < total_absolute_error(actual, forecast["naive_revenue"])
        assert (
            np.isfinite(forecast["predicted_cogs"]).all()
            and forecast["order_date"].min() > TIMELINE.validation_end
        )
        assert len(read_csv_folder(tmp_path / "test_predictions.csv")) == len(forecast)
        assert output.read("fold_errors").count() == 2 * holdout.N_FOLDS
        wape = as_dict(output.read("test_errors"), "model", "wape")["hybrid"]
        assert wape == pytest.approx(
            total_absolute_error(actual, forecast["predicted_revenue"])
            / actual.abs().sum()
        )

    def test_holdout_rows_do_not_leak_into_training(self, spark, awkward_dir):
        split_df = materialize(split_chronologically(daily_dataset(spark, awkward_dir)))
        perturbed_df = split_df.where("order_date < DATE '2022-10-01'").withColumn(
            "daily_revenue", expr("if(split_name = 'test', 1e9, daily_revenue)")
        )
        single_tree_config = replace(SMALL_BOOSTING_CONFIG, n_trees=1)
        results = (
            holdout.run_holdout_forecast(df, single_tree_config).predictions
            for df in (split_df, perturbed_df)
        )
        assert_same_rows(
            *(
                df.where("order_date < DATE '2022-10-01'").drop("actual_revenue")
                for df in results
            )
        )
