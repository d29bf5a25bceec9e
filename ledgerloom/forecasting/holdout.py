"""Lightweight hybrid model for days with known traffic and orders: an additive model plus boosted residuals.

Predicts test period revenue and cost from all other columns of the daily dataset, including same-day features.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from ledgerloom.datasets.daily import DAILY_FEATURES
from ledgerloom.datasets.encoding import cast_features
from ledgerloom.datasets.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    with_time_block,
)
from ledgerloom.facts.rollups import SALES_SERIES, STORE_DAY
from ledgerloom.forecasting.structural import (
    DAYS_PER_YEAR,
    Season,
    Structure,
    decompose,
)
from ledgerloom.forecasting.tuning import (
    Search,
    Trial,
    best_trial,
    settings_table,
    trials_table,
)
from ledgerloom.models.metrics import compare_forecasts, forecast_errors
from ledgerloom.models.training import (
    BoostedRegressor,
    BoostingConfig,
    max_concurrent_fits,
    materialize_for_training,
)
from ledgerloom.operators.rows import stack, union_all
from ledgerloom.session import map_concurrently
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.storage import materialize

N_FOLDS = 3

ADDITIVE_STRUCTURE = Structure(
    seasons=(Season(DAYS_PER_YEAR, 10, prior=0.3), Season(7, 3, prior=0.2)),
    multiplicative=False,
    holiday_prior=None,
    regressors=("is_public_holiday", "is_mega_sale", "is_weekend", "total_sessions"),
)
HOLDOUT_BOOSTING = BoostingConfig(
    n_trees=60,
    max_depth=5,
    learning_rate=0.1,
    row_sample=0.8,
    column_sample=0.8,
    min_leaf_rows=20,
)
HOLDOUT_SEARCH = Search(
    min_trees=100,
    max_trees=120,
    max_depth=(3, 10),
    learning_rate=(0.01, 0.3),
    column_sample=(0.6, 1),
)


@dataclass(frozen=True)
class HoldoutResult:
    """Test set predictions and revenue error metrics for each expanding-window fold of the training set."""

    predictions: DataFrame
    fold_errors: DataFrame


@dataclass(frozen=True)
class _Decomposed:
    """Training and held-out rows with their structural component, fitted on `training` only."""

    training: DataFrame
    held_out: DataFrame

    @classmethod
    def of(cls, df: DataFrame, target_col: str, fit_on: Column) -> "_Decomposed":
        decomposed_df = materialize(
            decompose(df, SALES_SERIES, target_col, fit_on, ADDITIVE_STRUCTURE)
        )
        return cls(
            materialize_for_training(decomposed_df.filter(fit_on), STORE_DAY),
            decomposed_df.filter(~fit_on),
        )

    def predict(self, settings: BoostingConfig) -> DataFrame:
        """Fit trees to training residuals and return held-out rows with both components summed in `predicted`."""
        if self.training.isEmpty():
            return self.held_out.withColumn("predicted", col("fitted"))
        scored_df = BoostedRegressor.fit(
            self.training, DAILY_FEATURES, "residual", settings
        ).transform(self.held_out)
        return scored_df.withColumn(
            "predicted", col("fitted") + col("prediction")
        ).drop("prediction")


def _prepare_model_input(split_df: DataFrame) -> DataFrame:
    """Add the `naive` forecast, keep only stores with training data and cast features to numeric."""
    derived_exprs = {
        "naive": col("revenue_lag_1"),
        "is_trained": SALES_SERIES.whole(bool_or(in_split(TRAIN))),
    }
    return cast_features(
        split_df.withColumns(derived_exprs).filter("is_trained"), DAILY_FEATURES
    )


def run_trials(split_df: DataFrame, search: Search = HOLDOUT_SEARCH) -> list[Trial]:
    """Score each sampled configuration by validation revenue WAPE. Return no trials if the validation set is empty."""
    decomposed = _Decomposed.of(
        _prepare_model_input(split_df.filter(~in_split(TEST))),
        "daily_revenue",
        in_split(TRAIN),
    )

    def run_trial(settings: BoostingConfig) -> Trial:
        metrics = (
            decomposed.predict(settings)
            .agg(*forecast_errors("daily_revenue", "predicted"))
            .first()
        )
        return Trial(settings, (metrics.wape,))

    if decomposed.held_out.isEmpty():
        return []
    return map_concurrently(
        split_df.sparkSession,
        run_trial,
        search.draw(),
        max_concurrent_fits(decomposed.training, DAILY_FEATURES),
    )


def tune(
    split_df: DataFrame, output: OutputFolder, search: Search = HOLDOUT_SEARCH
) -> DataFrame:
    """Tune hyperparameters, write the full best configuration to `best_settings`, and write and return `trials`.

    If the validation set is empty, no trials run and the default settings are written.
    """
    spark = split_df.sparkSession
    trials = run_trials(split_df, search)
    output.write(
        "best_settings",
        settings_table(
            spark, best_trial(trials).settings if trials else HOLDOUT_BOOSTING
        ),
    )
    trials_df = (
        trials_table(spark, trials, n_folds=1)
        .drop("wape_1")
        .withColumnRenamed("mean_wape", "wape")
    )
    return output.write("trials", trials_df)


def _join_predictions(
    revenue_df: DataFrame, cogs_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    return revenue_df.join(
        cogs_df.select(*STORE_DAY, col("predicted").alias("predicted_cogs")), STORE_DAY
    ).select(
        *STORE_DAY,
        col("daily_revenue").alias("actual_revenue"),
        col("daily_cogs").alias("actual_cogs"),
        col("naive").alias("naive_revenue"),
        col("predicted").alias("predicted_revenue"),
        "predicted_cogs",
        *extra_cols,
    )


def predict_held_out(split_df: DataFrame, settings: BoostingConfig) -> DataFrame:
    """Predict validation and test rows, including `split_name` and the pre-boosting estimate `additive_revenue`."""
    input_df = materialize(_prepare_model_input(split_df))

    def predict(target_col: str) -> DataFrame:
        return _Decomposed.of(input_df, target_col, in_split(TRAIN)).predict(settings)

    revenue_df, cogs_df = map_concurrently(
        split_df.sparkSession, predict, ("daily_revenue", "daily_cogs")
    )
    return _join_predictions(
        revenue_df, cogs_df, "split_name", col("fitted").alias("additive_revenue")
    )


def compute_errors_by_store(predictions_df: DataFrame) -> DataFrame:
    """Compute revenue errors from `predict_held_out` output per store, split and model (naive, additive, tuned)."""
    prediction_cols = {
        "naive": "naive_revenue",
        "additive": "additive_revenue",
        "tuned": "predicted_revenue",
    }
    stacked_predictions = stack(
        {"model_name": name, "predicted": col(column)}
        for name, column in prediction_cols.items()
    )
    keys = ("store_id", "split_name", "model_name")
    return (
        predictions_df.select(
            "store_id", "split_name", "actual_revenue", stacked_predictions
        )
        .groupBy(*keys)
        .agg(
            *forecast_errors("actual_revenue", "predicted"),
            F.sum(F.abs("actual_revenue")).alias("abs_revenue"),
        )
        .select(*keys, "n_days", "abs_revenue", "wape", "rmse")
    )


def run_holdout_forecast(
    split_df: DataFrame, settings: BoostingConfig = HOLDOUT_BOOSTING
) -> HoldoutResult:
    """Predict the test set of the chronologically split daily dataset for every store with training data."""
    spark = split_df.sparkSession
    input_df = materialize(_prepare_model_input(split_df.filter(~in_split(VALIDATION))))
    blocks_df = with_time_block(input_df.filter(in_split(TRAIN)), SALES_SERIES, N_FOLDS)
    block = col("time_block")
    tasks = [
        (input_df, "daily_revenue", in_split(TRAIN)),
        (input_df, "daily_cogs", in_split(TRAIN)),
        *(
            (blocks_df.filter(block <= fold), "daily_revenue", block < fold)
            for fold in range(1, N_FOLDS + 1)
        ),
    ]
    revenue_df, cogs_df, *fold_dfs = map_concurrently(
        spark,
        lambda task: _Decomposed.of(*task).predict(settings),
        tasks,
        max_concurrent_fits(input_df, DAILY_FEATURES),
    )

    predictions_df = _join_predictions(revenue_df, cogs_df)
    cv_predictions_df = union_all(fold_dfs).withColumnRenamed("time_block", "fold")
    prediction_cols = {"naive": "naive", "hybrid": "predicted"}
    return HoldoutResult(
        predictions_df,
        compare_forecasts(
            cv_predictions_df, "daily_revenue", prediction_cols, by=["fold"]
        ),
    )


def compute_holdout_errors(predictions_df: DataFrame) -> DataFrame:
    """Compare test set revenue errors for the hybrid model and the naive previous-day forecast."""
    return compare_forecasts(
        predictions_df,
        "actual_revenue",
        {"naive": "naive_revenue", "hybrid": "predicted_revenue"},
    )
