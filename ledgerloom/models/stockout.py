"""Stockout risk: a random forest that detects the minority class of products about to go out of stock."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, when

from ledgerloom.datasets.balance import balanced_set, class_counts, synthetic_positives
from ledgerloom.datasets.products import LABEL, STOCKOUT_FEATURES
from ledgerloom.datasets.splits import assign_stratified_folds
from ledgerloom.models.attribution import Explainer, largest_contributions
from ledgerloom.models.ensemble import TreeEnsemble, export_trees
from ledgerloom.models.metrics import precision_recall_curve
from ledgerloom.models.training import (
    assemble_features,
    max_concurrent_fits,
    materialize_for_training,
)
from ledgerloom.operators.rows import union_all
from ledgerloom.session import map_concurrently
from ledgerloom.settings import SEED
from ledgerloom.sources.storage import materialize

# Each task deserializes the whole forest and precomputes every leaf's Shapley values. Large tasks amortize that cost.
_SCORING_TASK_ROWS = 50_000


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. Positives are upweighted, as a missed stockout costs far more than a false alarm.

    `max_depth` defaults to MLlib's maximum. Model size grows with the number of products; lower the depth to limit it.
    """

    n_trees: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 2
    positive_weight: float = 300.0
    split_candidates: int = 64
    seed: int = SEED


STOCKOUT_FOREST = ForestConfig()


@dataclass(frozen=True)
class StockoutModel:
    """A fitted random forest, or a constant prediction if the training data had only one class."""

    forest: RandomForestClassificationModel | None
    only_class: float = 0.0

    def export(self, spark: SparkSession) -> TreeEnsemble:
        if self.forest is None:
            return TreeEnsemble.constant(STOCKOUT_FEATURES, self.only_class)
        n_trees = self.forest.getNumTrees
        return export_trees(
            spark, self.forest, STOCKOUT_FEATURES, [1 / n_trees] * n_trees
        )


def fit_stockout_model(
    products_df: DataFrame, config: ForestConfig = STOCKOUT_FOREST
) -> StockoutModel:
    """Oversample with synthetic positives and fit the forest. Returns a constant model if there is only one class.

    `products_df` is the materialized stockout dataset, with its features cast to doubles.
    """
    n_negatives, n_positives = class_counts(products_df, LABEL)
    if not (n_negatives and n_positives):
        return StockoutModel(None, float(n_positives > 0))
    synthetic_df = synthetic_positives(
        products_df, "product_id", STOCKOUT_FEATURES, LABEL, seed=config.seed
    )
    balanced_df = balanced_set(
        products_df, materialize(synthetic_df), "product_id", STOCKOUT_FEATURES, LABEL
    )
    weighted_df = balanced_df.withColumn(
        "weight", when(col(LABEL) == 1, config.positive_weight).otherwise(1.0)
    )
    estimator = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=config.n_trees,
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_leaf_rows,
        maxBins=config.split_candidates,
        seed=config.seed,
        # Avoid traversing every tree from the root for each row at every level.
        cacheNodeIds=True,
    )
    train_df = materialize_for_training(
        weighted_df, ["product_id", "synthetic_no"], trees_at_once=config.n_trees
    )
    return StockoutModel(estimator.fit(assemble_features(train_df, STOCKOUT_FEATURES)))


def score_products(products_df: DataFrame, model: StockoutModel) -> DataFrame:
    """Add each product's `risk_probability`."""
    if model.forest is None:
        return products_df.withColumn("risk_probability", lit(model.only_class))
    n_partitions = max(
        products_df.sparkSession.sparkContext.defaultParallelism,
        products_df.count() // _SCORING_TASK_ROWS,
    )
    scored_df = model.forest.transform(
        assemble_features(
            products_df.repartition(n_partitions, "product_id"), STOCKOUT_FEATURES
        )
    )
    return scored_df.select(
        *products_df.columns,
        vector_to_array("probability")[1].alias("risk_probability"),
    )


def cross_validate(
    products_df: DataFrame, config: ForestConfig = STOCKOUT_FOREST, n_folds: int = 3
) -> DataFrame:
    """Add each product's `fold` and out-of-fold `risk_probability`.

    Classes are balanced after the split, so held-out products cannot leak into the synthetic training samples.
    """
    folds_df = materialize(
        assign_stratified_folds(products_df, "product_id", LABEL, n_folds, config.seed)
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_stockout_model(folds_df.filter(col("fold") != fold), config)
        return score_products(folds_df.filter(col("fold") == fold), model)

    max_concurrency = max_concurrent_fits(
        folds_df, STOCKOUT_FEATURES, forest_trees=config.n_trees
    )
    return union_all(
        map_concurrently(
            products_df.sparkSession, score_fold, range(1, n_folds + 1), max_concurrency
        )
    )


def with_alerts(scored_df: DataFrame) -> DataFrame:
    """Add the `threshold` that maximizes F1, and `is_alert` for products at or above it.

    The threshold defaults to 1 if there are no positive labels.
    """
    curve_df = precision_recall_curve(scored_df, "risk_probability", LABEL)
    best_point = curve_df.filter(col("is_best") & (col("n_true") > 0)).first()
    threshold = lit(best_point.threshold if best_point else 1.0)
    return scored_df.withColumns(
        {"threshold": threshold, "is_alert": col("risk_probability") >= threshold}
    )


def build_restock_list(alerts_df: DataFrame) -> DataFrame:
    """Return the products with an alert, sorted by descending risk."""
    columns = (
        "product_id",
        "risk_probability",
        "stock_on_hand",
        "daily_velocity",
        "gmroi",
    )
    return (
        alerts_df.filter("is_alert")
        .select(*columns)
        .orderBy(desc("risk_probability"), "product_id")
    )


def compute_attributions(products_df: DataFrame, model: StockoutModel) -> DataFrame:
    """Return one row per product and feature. A product's contributions plus `base_value` sum to its probability."""
    explainer = Explainer(model.export(products_df.sparkSession))
    attributions_df = explainer.explain(
        score_products(products_df, model), "product_id", "risk_probability"
    )
    return attributions_df.withColumn("base_value", lit(explainer.base_value))


def explain_alerts(
    alerts_df: DataFrame, model: StockoutModel, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` contributing features for each alert. `alerts_df` must include the feature columns.

    base_value + the top contributions + other_contribution = risk_probability.
    """
    alerted_products_df = alerts_df.filter("is_alert").drop("risk_probability")
    top_contributions_df = largest_contributions(
        compute_attributions(alerted_products_df, model), ["product_id"], top_n
    )
    explanation_cols = (
        "feature",
        "feature_value",
        "contribution",
        "other_contribution",
    )
    return top_contributions_df.select(
        "product_id",
        "contribution_rank",
        *explanation_cols,
        "base_value",
        "risk_probability",
    )


def mean_abs_contribution() -> Column:
    """Return an aggregate expression for feature importance over the output of `compute_attributions`."""
    return avg(F.abs("contribution")).alias("mean_abs_contribution")
