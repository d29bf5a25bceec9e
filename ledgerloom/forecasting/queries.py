"""Queries that build forecasts, evaluation metrics and diagnostics from a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.datasets.daily import build_daily_dataset
from ledgerloom.datasets.forecast_inputs import build_feature_matrix, sales_history
from ledgerloom.datasets.splits import (
    TEST,
    split_chronologically,
    in_split,
    split_by_date,
)
from ledgerloom.facts.rollups import LEDGER_SERIES
from ledgerloom.forecasting import baseline, holdout
from ledgerloom.functions.calendar import day_literal
from ledgerloom.functions.numeric import as_double, double_literal
from ledgerloom.models.training import BoostingConfig
from ledgerloom.session import run_concurrently
from ledgerloom.settings import TIMELINE
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.storage import materialize


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog.from_parquet(spark, data_dir)["daily_ledger"]


def _build_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.forecast_seasonal_baseline(_read_ledger(spark, data_dir))


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_matrix(sales_history(Catalog.from_parquet(spark, data_dir)))


def _load_daily_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_chronologically(
        materialize(build_daily_dataset(Catalog.from_parquet(spark, data_dir)))
    )


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store validation errors for the naive previous-day forecast, the benchmark for all models."""
    return baseline.evaluate_naive_forecast(_read_ledger(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal baseline on the last two years, both out-of-sample and in-sample."""
    last_year = TIMELINE.history_end.year
    return baseline.backtest(
        _read_ledger(spark, data_dir),
        (last_year - 2, last_year),
        last_year - 1,
        last_year,
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal baseline revenue forecast with 80% prediction intervals from per-store backtest errors."""
    return baseline.forecast_with_intervals(_read_ledger(spark, data_dir))


def holdout_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = holdout.HOLDOUT_BOOSTING,
) -> DataFrame:
    """Predict test period revenue and cost using an additive model with regressors plus boosted residuals.

    Exports `test_predictions` as CSV and writes `fold_errors` and `test_errors`.
    """
    output = OutputFolder(spark, output_dir)
    result = holdout.run_holdout_forecast(_load_daily_split(spark, data_dir), settings)
    predictions_df = materialize(result.predictions)
    run_concurrently(
        spark,
        lambda: output.export("test_predictions", predictions_df),
        lambda: output.write("fold_errors", result.fold_errors),
        lambda: output.write(
            "test_errors", holdout.compute_holdout_errors(predictions_df)
        ),
    )
    return predictions_df
