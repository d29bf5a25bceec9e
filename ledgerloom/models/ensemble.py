"""Fitted MLlib trees exported to NumPy arrays, for operations that MLlib does not support.

An MLlib model cannot be called inside a task or explain individual predictions. The arrays are serialized with the
tasks that use them; their size is bounded by the hyperparameters, at 2^(depth + 1) nodes per tree.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    pandas_udf,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.sources.storage import create_scratch_folder

LEAF_SENTINEL = -1

_TILE_ROWS_TIMES_TREES = 50_000

# The subset of MLlib's saved tree ensemble schema that this module reads.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<id int, prediction double, impurityStats array<double>, leftChild int, rightChild int,
                    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>
"""


def first_tree_weight(
    learning_rate: float, n_trees: int | np.ndarray
) -> float | np.ndarray:
    """Return the weight of MLlib's first boosted tree after `n_trees` iterations at the given learning rate.

    MLlib fits later trees to the residual of the first tree at full weight. The true residual also includes the part
    of the first tree not yet applied, so each iteration adds `learning_rate` times both its own tree and that part.
    """
    return 1 - (1 - learning_rate) ** n_trees


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An additive tree ensemble. All arrays except `roots` have one entry per node.

    A row goes `left` if its value of `feature` is at most `threshold`. A leaf has the feature `LEAF_SENTINEL` and is
    its own child. `value` already includes the tree's weight, and `cover` is the training weight that reached the node.
    `first_tree_rate` is the rate at which the first tree's weight grows, or 1 if it starts at full weight.
    """

    features: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    first_tree_rate: float = 1.0

    @classmethod
    def constant(cls, features: Sequence[str], value: float) -> "TreeEnsemble":
        """Create a constant model, used as a fallback when there is nothing to train on."""
        root = np.array([0])
        return cls(
            tuple(features),
            root,
            np.array([LEAF_SENTINEL]),
            np.zeros(1),
            root,
            root,
            np.array([value]),
            np.ones(1),
        )

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return the boosted model truncated to its first `n_trees` iterations."""
        value = self.value.copy()
        if n_trees < self.n_trees:
            value[: self.roots[1]] *= self._first_tree_progress()[n_trees - 1]
        return replace(self, roots=self.roots[:n_trees], value=value)

    def tree_outputs(self, rows: np.ndarray) -> np.ndarray:
        """Return each tree's output for each row of a feature matrix, with one column per tree."""
        node = np.tile(self.roots, (len(rows), 1))
        while (self.feature[node] != LEAF_SENTINEL).any():
            goes_left = (
                np.take_along_axis(rows, self.feature[node], axis=1)
                <= self.threshold[node]
            )
            node = np.where(goes_left, self.left[node], self.right[node])
        return self.value[node]

    def tiles(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split the rows into tiles whose `tree_outputs` fit in the CPU cache, regardless of the number of trees."""
        return np.array_split(
            rows, len(rows) * self.n_trees // _TILE_ROWS_TIMES_TREES + 1
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self.tree_outputs(tile).sum(axis=1) for tile in self.tiles(rows)]
        )

    def prediction(self) -> Column:
        """Return a prediction column for a DataFrame that has the feature columns."""
        return apply_to_feature_batches(self.features, self.predict, "double")

    def stages(self, rows: np.ndarray) -> np.ndarray:
        """Return staged predictions for each row of a feature matrix, with one column per boosting iteration."""
        outputs = self.tree_outputs(rows)
        first_tree_outputs = outputs[:, :1] * self._first_tree_progress()
        outputs[:, 0] = 0
        return first_tree_outputs + outputs.cumsum(axis=1)

    def _first_tree_progress(self) -> np.ndarray:
        """Return the first tree's weight after each boosting iteration, as a fraction of its final weight."""
        weights = first_tree_weight(
            self.first_tree_rate, np.arange(1, self.n_trees + 1)
        )
        return weights / weights[-1]


def export_trees(
    spark: SparkSession,
    model: GBTRegressionModel | RandomForestClassificationModel,
    features: Sequence[str],
    tree_weights: list[float],
) -> TreeEnsemble:
    """Convert a GBT regressor or binary random forest to a `TreeEnsemble`. Forest trees output class 1 probability."""
    path = f"{create_scratch_folder(spark, 'model')}/trees"
    model.save(path)
    stats = col("impurityStats")
    if isinstance(model, RandomForestClassificationModel):
        value = stats[1] / (stats[0] + stats[1])
        cover = stats[0] + stats[1]
    else:
        value, cover = col("prediction"), stats[0]
    nodes = (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            when(col("leftChild") < 0, LEAF_SENTINEL)
            .otherwise(col("split.featureIndex"))
            .alias("feature"),
            zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
            greatest("leftChild", "id").alias("left"),
            greatest("rightChild", "id").alias("right"),
            value.alias("value"),
            cover.alias("cover"),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    arrays = {name: nodes[name].to_numpy() for name in nodes.column_names}
    roots = np.flatnonzero(arrays.pop("id") == 0)
    tree_ids = arrays.pop("treeID")
    arrays |= {side: arrays[side] + roots[tree_ids] for side in ("left", "right")}
    arrays["value"] = arrays["value"] * np.array(tree_weights)[tree_ids]
    return TreeEnsemble(tuple(features), roots, **arrays)


def apply_to_feature_batches(
    features: Sequence[str], func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply `func` to a DataFrame's feature columns as a NumPy matrix, one Arrow batch at a time."""

    @pandas_udf(return_type)
    def apply(batch: pd.DataFrame) -> pd.Series:
        result = func(batch.to_numpy(dtype=float))
        return pd.Series(result if result.ndim == 1 else list(result))

    return apply(struct(*features))
