"""Repeat-purchase propensity: a class-weighted gradient-boosted classifier trained on the customer dataset."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_pop, when

from ledgerloom.datasets.balance import class_counts
from ledgerloom.datasets.customers import LABEL, PROPENSITY_FEATURES, PURCHASE_FEATURES
from ledgerloom.datasets.encoding import RobustScaler, cast_features
from ledgerloom.datasets.splits import (
    STOP,
    TRAIN,
    in_split,
    split_for_early_stopping,
    assign_stratified_folds,
)
from ledgerloom.functions.numeric import ratio
from ledgerloom.models.metrics import DECISION_THRESHOLD, f1_score
from ledgerloom.models.training import (
    BoostingConfig,
    assemble_features,
    truncate_ensemble,
    fit_boosted,
    materialize_for_training,
    fit_with_early_stopping,
)
from ledgerloom.operators.rows import literal_table, union_all
from ledgerloom.operators.summaries import window_aggregate
from ledgerloom.session import map_concurrently

N_FOLDS = 5
PROPENSITY_BOOSTING = BoostingConfig(
    n_trees=500, max_depth=6, learning_rate=0.05, min_leaf_rows=20, patience=50
)

# With this many customers the model overfits slowly, so trying smaller ensembles first would mostly be wasted work.
LARGE_CUSTOMER_COUNT = 100_000


def baseline_score(days_per_order: int = 40) -> Column:
    """Return a heuristic score from 0 to 1 in which each past order offsets `days_per_order` days of inactivity."""
    credit_days = days_per_order * col("frequency")
    return ratio(credit_days, credit_days + col("recency_days") + 1)


@dataclass(frozen=True)
class PropensityModel:
    """A fitted scaler and tree ensemble. If there are no trees, the model predicts the training base rate.

    `stop_losses` holds the validation log loss after each boosting iteration, up to where early stopping ended.
    """

    scaler: RobustScaler
    trees: GBTClassificationModel | None
    base_rate: float
    stop_losses: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        config: BoostingConfig = PROPENSITY_BOOSTING,
        stop_rows: DataFrame | None = None,
        n_fits: int = 1,
    ) -> "PropensityModel":
        """Fit on the output of `prepare_training_data`, weighting positives to balance the classes.

        The ensemble is truncated at the lowest log loss on the validation set `stop_rows`, which defaults to a 20%
        holdout of `train_df`. No trees are fitted if there is only one class or the validation set is empty.
        `n_fits` is the number of models being fitted concurrently.
        """
        scaler = RobustScaler.fit(train_df, PURCHASE_FEATURES)
        if stop_rows is None:
            split_df = split_for_early_stopping(
                train_df, "customer_id", LABEL, config.seed
            )
            materialized_df = materialize_for_training(
                split_df, ["customer_id"], n_fits=n_fits
            )
            train_df, stop_rows = materialized_df.filter(
                in_split(TRAIN)
            ), materialized_df.filter(in_split(STOP))
        n_negatives, n_positives = class_counts(train_df, LABEL)
        base_rate = n_positives / max(n_negatives + n_positives, 1)
        if not (n_negatives and n_positives) or stop_rows.isEmpty():
            return cls(scaler, None, base_rate)

        def preprocess(df: DataFrame, positive_weight: float) -> DataFrame:
            weighted_df = df.withColumn(
                "weight", when(col(LABEL) == 1, positive_weight).otherwise(1.0)
            )
            return assemble_features(scaler.transform(weighted_df), PROPENSITY_FEATURES)

        def fit_trees(fit_config: BoostingConfig) -> GBTClassificationModel:
            estimator = GBTClassifier(
                labelCol=LABEL, weightCol="weight", **fit_config.mllib_parameters()
            )
            return fit_boosted(
                estimator,
                preprocess(train_df, n_negatives / n_positives),
                PROPENSITY_FEATURES,
            )

        def compute_log_losses(trees: GBTClassificationModel) -> list[float]:
            return [
                deviance / 2
                for deviance in trees.evaluateEachIteration(preprocess(stop_rows, 1.0))
            ]

        trees, losses = fit_with_early_stopping(
            config,
            fit_trees,
            compute_log_losses,
            ends_late=n_negatives + n_positives >= LARGE_CUSTOMER_COUNT,
        )
        return cls(
            scaler,
            truncate_ensemble(trees, losses.index(min(losses)) + 1),
            base_rate,
            losses,
        )

    @property
    def n_trees(self) -> int:
        return 0 if self.trees is None else self.trees.getNumTrees

    def score(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `passthrough_cols` with the repeat-purchase `probability` and the 0/1 `predicted` label."""
        probability = lit(self.base_rate)
        if self.trees is not None:
            df = self.trees.transform(
                assemble_features(self.scaler.transform(df), PROPENSITY_FEATURES)
            )
            probability = vector_to_array(col("probability"))[1]
        scored_df = df.select(*passthrough_cols, probability.alias("probability"))
        return scored_df.withColumn(
            "predicted", (col("probability") > DECISION_THRESHOLD).cast("int")
        )

    def gain_shares(self) -> list[float]:
        """Return each feature's share of the total split gain, or all zeros if the model has no splits."""
        shares = self.trees.featureImportances.toArray().tolist() if self.trees else []
        return shares + [0.0] * (len(PROPENSITY_FEATURES) - len(shares))


def prepare_training_data(df: DataFrame) -> DataFrame:
    """Drop `later_spend`, cast the features to numeric and materialize the propensity dataset for training."""
    return materialize_for_training(
        cast_features(df.drop("later_spend"), PROPENSITY_FEATURES), ["customer_id"]
    )


def cross_validate(
    df: DataFrame, config: BoostingConfig = PROPENSITY_BOOSTING, n_folds: int = N_FOLDS
) -> tuple[DataFrame, list[PropensityModel]]:
    """Run stratified k-fold cross-validation. Returns the out-of-fold scores and the model for each fold."""
    folds_df = prepare_training_data(
        assign_stratified_folds(df, "customer_id", LABEL, n_folds, config.seed)
    )
    folds = range(1, n_folds + 1)

    def fit_fold(fold: int) -> PropensityModel:
        return PropensityModel.fit(
            folds_df.filter(col("fold") != fold), config, n_fits=n_folds
        )

    models = map_concurrently(df.sparkSession, fit_fold, folds)
    holdout_dfs = (folds_df.filter(col("fold") == fold) for fold in folds)
    return (
        union_all(
            model.score(holdout_df, "customer_id", LABEL, "fold")
            for model, holdout_df in zip(models, holdout_dfs)
        ),
        models,
    )


def f1_per_fold(scored_df: DataFrame) -> DataFrame:
    """Compute F1 per fold, along with its mean and population standard deviation across folds."""
    is_predicted_positive = col("predicted") == 1
    is_positive = col(LABEL) == 1
    f1 = f1_score(
        count_if(is_predicted_positive & is_positive),
        count_if(is_predicted_positive),
        count_if(is_positive),
    )
    fold_metrics_df = scored_df.groupBy("fold").agg(
        count("*").alias("n_customers"), f1.alias("f1")
    )
    return fold_metrics_df.withColumns(
        {
            "mean_f1": window_aggregate(avg("f1")),
            "std_f1": window_aggregate(stddev_pop("f1")),
        }
    )


def gain_importance(spark: SparkSession, models: list[PropensityModel]) -> DataFrame:
    """Rank features by their share of split gain, averaged over the models."""
    shares_by_feature = zip(*(model.gain_shares() for model in models))
    mean_shares = {
        feature: sum(values) / len(models)
        for feature, values in zip(PROPENSITY_FEATURES, shares_by_feature)
    }
    ranked_features = sorted(
        mean_shares, key=lambda feature: (-mean_shares[feature], feature)
    )
    rows = [
        (feature, mean_shares[feature], rank)
        for rank, feature in enumerate(ranked_features, start=1)
    ]
    return literal_table(
        spark, rows, "feature string, gain_share double, importance_rank int"
    )
