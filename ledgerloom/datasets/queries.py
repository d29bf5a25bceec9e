"""Queries that build features, datasets and splits from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.datasets import daily, forecast_inputs, splits
from ledgerloom.datasets.encoding import RobustScaler, cast_features
from ledgerloom.facts.rollups import (
    LEDGER_SERIES,
    STORE_DAY,
    daily_revenue,
    daily_sales,
)
from ledgerloom.functions.calendar import day_literal
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.settings import TIMELINE
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.storage import materialize


def daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily forecasting dataset for all stores."""
    return daily.build_daily_dataset(Catalog.from_parquet(spark, data_dir))


def forecast_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger-corrected target and the 46 forecast features per store and day."""
    return forecast_inputs.build_feature_matrix(
        forecast_inputs.sales_history(Catalog.from_parquet(spark, data_dir))
    )


def future_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known and estimated covariates per store and forecast date."""
    tables = Catalog.from_parquet(spark, data_dir)
    history_df = daily_revenue(tables).filter(
        col("order_date") <= day_literal(TIMELINE.history_end)
    )
    return forecast_inputs.build_future_covariates(
        daily.with_traffic(history_df, tables["web_traffic"])
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily revenue, cost and their one-year lags by date into training, validation and test sets."""
    target_cols = list(daily.TARGETS.values())
    lags = daily.year_lags()
    sales_df = cast_amounts_to_double(
        daily_sales(Catalog.from_parquet(spark, data_dir)).select(
            *STORE_DAY, *target_cols
        )
    )
    split_df = splits.split_chronologically(materialize(sales_df.withColumns(lags)))
    return split_df.select(*STORE_DAY, "split_name", *target_cols, *lags)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store's training dates to five expanding-window cross-validation folds."""
    dates_df = Catalog.from_parquet(spark, data_dir)["daily_ledger"].select(
        "store_id", "ledger_date"
    )
    train_df = dates_df.filter(col("ledger_date") <= day_literal(TIMELINE.train_end))
    return splits.assign_expanding_folds(train_df, LEDGER_SERIES).select(
        "store_id", "fold", "ledger_date", "fold_role"
    )
