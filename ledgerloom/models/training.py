"""Reproducible, distributed training of MLlib tree models."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypeVar

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.models import boosting
from ledgerloom.models.ensemble import (
    TreeEnsemble,
    export_trees,
    first_tree_weight,
    apply_to_feature_batches,
)
from ledgerloom.models.mllib import BoostedModel, Learner
from ledgerloom.session import MAX_CONCURRENT_ACTIONS
from ledgerloom.settings import SEED
from ledgerloom.sources.storage import is_mounted, materialize, get_shared_folder

# Every tree level is a Spark job, so balance task overhead against parallelism. Small datasets get one task per
# 20,000 (row, tree) pairs being trained at once, up to eight tasks. Large datasets get one task per 250,000 rows.
_SMALL_TASK_ROWS = 20_000
_MAX_SMALL_TASKS = 8
_LARGE_TASK_ROWS = 250_000

# A forest processes each row for every tree at every level, so it needs more tasks than its row count suggests.
_TASK_ROWS_TIMES_TREES = 15_000_000

# Approximate cache size per row of a boosted fit: one bin per feature, plus the label, weight and latest predictions.
_CACHED_FEATURE_BYTES, _CACHED_ROW_BYTES = 4, 240

# At `MANY_ROWS` and above, the fit caches binned blocks instead. Each row takes one byte per feature, plus this many
# for its label, weight, samples and predictions.
_BINNED_ROW_BYTES = 64

# A forest also caches the bootstrap sample count and the most recent node IDs for each row and tree.
_CACHED_TREE_BYTES = 16

# At this row count and above, columnar aggregation outweighs the overhead of running each level's tasks in Python.
MANY_ROWS = 250_000

Model = TypeVar("Model")


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. `column_sample` is applied per node.

    Without a validation set, all `n_trees` are trained. With one, `n_trees` is an upper bound and training stops early
    after `patience` iterations without improvement.
    """

    n_trees: int
    max_depth: int
    learning_rate: float
    row_sample: float = 1.0
    column_sample: float = 1.0
    min_leaf_rows: int = 1
    seed: int = SEED
    patience: int = 50

    def mllib_parameters(self) -> dict[str, object]:
        return {
            "maxIter": self.n_trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.row_sample,
            "featureSubsetStrategy": (
                str(self.column_sample) if self.column_sample < 1 else "all"
            ),
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }


def fit_with_early_stopping(
    config: BoostingConfig,
    fit: Callable[[BoostingConfig], Model],
    compute_losses: Callable[[Model], list[float]],
    ends_late: bool = False,
    likely_best: int | None = None,
) -> tuple[Model, list[float]]:
    """Train until the validation loss stops improving. Returns the model and the per-iteration losses up to the
    stopping point; the first minimum gives the number of trees to keep.

    MLlib supports neither patience nor warm starts, so a model that is still improving is refitted with twice as many
    trees. Set `ends_late` to train all trees in one fit when a late stop is expected. The losses are the same either way.
    The initial fit allows for twice `likely_best`, an estimate of the best tree count (e.g. from a similar model).
    """
    initial_n_trees = 2 * (likely_best or config.patience) + config.patience
    n_trees = config.n_trees if ends_late else min(config.n_trees, initial_n_trees)
    while True:
        model = fit(replace(config, n_trees=n_trees))
        losses, best_index = compute_losses(model), 0
        for index, loss in enumerate(losses):
            best_index = index if loss < losses[best_index] else best_index
            if index - best_index == config.patience:
                return model, losses[: index + 1]
        if n_trees == config.n_trees or not losses:
            return model, losses
        n_trees = min(config.n_trees, 2 * n_trees)


def truncate_ensemble(
    model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return a classifier with only the first `n_trees` trees, using a public MLlib constructor not exposed in PySpark.

    Its `featureImportances` vector ends at the last feature used in a split.
    """
    constructor = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    java_model = model._java_obj
    return GBTClassificationModel(
        constructor(
            model.uid, java_model.trees()[:n_trees], java_model.treeWeights()[:n_trees]
        )
    )


def materialize_for_training(
    df: DataFrame, keys: Sequence[str], trees_at_once: int = 1, n_fits: int = 1
) -> DataFrame:
    """Materialize `df`, deterministically partitioned and sorted by its unique `keys`. `df` is read twice.

    MLlib samples by position within a partition, so a seed only reproduces a model if the row layout is also the same.
    The `n_fits` concurrent fits share the cluster's cores, so they split the task budget for small datasets.
    """
    n_rows = df.count()
    n_small_partitions = min(
        math.ceil(n_rows * trees_at_once / _SMALL_TASK_ROWS),
        math.ceil(_MAX_SMALL_TASKS / n_fits),
    )
    n_forest_partitions = math.ceil(n_rows * trees_at_once / _TASK_ROWS_TIMES_TREES)
    n_partitions = max(
        1, n_small_partitions, n_forest_partitions, math.ceil(n_rows / _LARGE_TASK_ROWS)
    )
    return materialize(df.repartition(n_partitions, *keys).sortWithinPartitions(*keys))


def max_concurrent_fits(
    df: DataFrame, feature_cols: Sequence[str], forest_trees: int = 0
) -> int:
    """Return how many boosted models, or forests of `forest_trees` trees, can be fitted concurrently on `df`.

    Each fit caches its own copy of the data. Copies that exceed cluster memory would be read from disk at every level.
    """
    spark = df.sparkSession
    n_rows = max(df.count(), 1)
    row_bytes = (
        _CACHED_FEATURE_BYTES * len(feature_cols)
        + _CACHED_ROW_BYTES
        + _CACHED_TREE_BYTES * forest_trees
    )
    if (
        n_rows >= MANY_ROWS
        and not forest_trees
        and is_mounted(spark, get_shared_folder(spark))
    ):
        row_bytes = len(feature_cols) + _BINNED_ROW_BYTES
    return max(
        1, min(_cache_bytes(spark) // (n_rows * row_bytes), MAX_CONCURRENT_ACTIONS)
    )


def _cache_bytes(spark: SparkSession) -> int:
    """Return 75% of Spark's maximum storage memory, in bytes. The rest is reserved for running tasks."""
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jsc.sc().getExecutorMemoryStatus()
    )
    return (
        sum(max_and_remaining._1() for max_and_remaining in memory_status.values())
        * 3
        // 4
    )


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the `features` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_boosted(
    estimator: Learner, assembled_df: DataFrame, feature_cols: Sequence[str]
) -> BoostedModel:
    """Fit an estimator configured with `mllib_parameters` on assembled output of `materialize_for_training`."""
    n_rows = assembled_df.count()
    if n_rows < MANY_ROWS or estimator.getMaxDepth() > boosting.MAX_DEPTH:
        return estimator.fit(assembled_df)
    return boosting.fit_binned(estimator, assembled_df, feature_cols, n_rows)


@dataclass(frozen=True)
class BoostedRegressor:
    """A gradient-boosted regressor with squared loss. Each tree corrects a `learning_rate` fraction of the residual.

    MLlib gives the first tree full weight, which overfits a noisy series. Here its weight ramps up over the iterations.
    """

    model: GBTRegressionModel
    features: Sequence[str]
    settings: BoostingConfig

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        target_col: str,
        config: BoostingConfig,
    ) -> "BoostedRegressor":
        """Fit on the output of `materialize_for_training`."""
        # MLlib fits its later trees to twice the residual, the gradient of the squared error.
        parameters = config.mllib_parameters() | {"stepSize": config.learning_rate / 2}
        estimator = GBTRegressor(labelCol=target_col, **parameters)
        return cls(
            fit_boosted(
                estimator, assemble_features(train_df, feature_cols), feature_cols
            ),
            feature_cols,
            config,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, computed entirely in the JVM."""
        scored_df = self.model.transform(self._with_first_tree(df))
        prediction = col("prediction") - (1 - self._first_weight()) * col("first_tree")
        return scored_df.select(*df.columns, prediction.alias("prediction"))

    def transform_in_stages(self, df: DataFrame) -> DataFrame:
        """Add `predictions`, an array with the staged prediction after each boosting iteration."""
        return df.withColumn(
            "predictions",
            apply_to_feature_batches(self.features, self.trees.stages, "array<double>"),
        )

    @cached_property
    def trees(self) -> TreeEnsemble:
        weights = [self._first_weight(), *self.model.treeWeights[1:]]
        trees = export_trees(SparkSession.active(), self.model, self.features, weights)
        return replace(trees, first_tree_rate=self.settings.learning_rate)

    def _with_first_tree(self, df: DataFrame) -> DataFrame:
        return (
            self.model.trees[0]
            .setPredictionCol("first_tree")
            .transform(assemble_features(df, self.features))
        )

    def _first_weight(self) -> float:
        return first_tree_weight(self.settings.learning_rate, self.settings.n_trees)
