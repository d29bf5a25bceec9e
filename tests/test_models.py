import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from ledgerloom.models import metrics, propensity, queries, stockout
from ledgerloom.models.ensemble import LEAF_SENTINEL, export_trees
from ledgerloom.models.training import (
    BoostedRegressor,
    BoostingConfig,
    assemble_features,
    truncate_ensemble,
    materialize_for_training,
    fit_with_early_stopping,
)
from ledgerloom.operators.rows import literal_table
from tests.helpers import to_pandas

FEATURES = ["a", "b", "c", "d", "constant"]
SETTINGS = BoostingConfig(
    n_trees=4, max_depth=5, learning_rate=0.3, row_sample=0.8, column_sample=0.8
)
LOW_PATIENCE_CONFIG = replace(propensity.PROPENSITY_BOOSTING, patience=4)
SMALL_FOREST = replace(stockout.STOCKOUT_FOREST, n_trees=10)


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(2).normal(size=(400, 4))
    y = x[:, 0] * x[:, 1] + np.abs(x[:, 2])
    records = [
        (index, *values, 1.0, target)
        for index, (values, target) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    schema = ", ".join(["id long", *(f"{name} double" for name in (*FEATURES, "y"))])
    return literal_table(spark, records, schema)


@pytest.fixture(scope="module", params=["boosted", "forest"])
def fitted(spark, rows, request):
    """Fit a model and return its exported trees, the feature matrix and the JVM's reference predictions."""
    train_df = materialize_for_training(rows, ["id"])
    if request.param != "forest":
        model = BoostedRegressor.fit(train_df, FEATURES, "y", SETTINGS)
        trees = model.trees
        scored_df = model.transform(rows)
    else:
        labelled_df = assemble_features(train_df, FEATURES).selectExpr(
            "features", "int(y > 1) AS label", "if(y > 1, 9, 1) AS w"
        )
        model = RandomForestClassifier(
            numTrees=5, maxDepth=7, weightCol="w", seed=1
        ).fit(labelled_df)
        trees = export_trees(spark, model, FEATURES, [0.2] * 5)
        scored_df = model.transform(assemble_features(rows, FEATURES))
        scored_df = scored_df.withColumn(
            "prediction", vector_to_array(col("probability"))[1]
        )
    scored_df = to_pandas(scored_df.select(*FEATURES, "prediction"))
    return trees, scored_df[FEATURES].to_numpy(), scored_df["prediction"].to_numpy()


def expected_output(trees, row, known_features):
    """Compute the expected prediction given only `known_features`, directly from the definition."""

    def evaluate_node(node):
        feature = trees.feature[node]
        left = trees.left[node]
        right = trees.right[node]
        if feature == LEAF_SENTINEL:
            return trees.value[node]
        if feature in known_features:
            return evaluate_node(
                left if row[feature] <= trees.threshold[node] else right
            )
        return (
            sum(trees.cover[child] * evaluate_node(child) for child in (left, right))
            / trees.cover[node]
        )

    return sum(evaluate_node(root) for root in trees.roots)


def shapley_by_enumeration(trees, row, feature):
    other_features = [index for index in range(len(row)) if index != feature]
    return sum(
        (
            expected_output(trees, row, {*subset, feature})
            - expected_output(trees, row, set(subset))
        )
        / (len(row) * math.comb(len(other_features), size))
        for size in range(len(row))
        for subset in combinations(other_features, size)
    )


class TestTrees:
    def test_exported_trees_match_mllib_predictions(self, fitted):
        trees, matrix, expected = fitted
        np.testing.assert_allclose(trees.predict(matrix), expected, atol=1e-12)

    def test_seeded_fit_is_independent_of_partitioning_and_row_order(self, rows):
        input_dfs = (rows.coalesce(1), rows.orderBy(desc("y")).repartition(5))
        regressor_a, regressor_b = (
            BoostedRegressor.fit(
                materialize_for_training(df, ["id"]), FEATURES, "y", SETTINGS
            )
            for df in input_dfs
        )
        assert (
            regressor_a.model.toDebugString.splitlines()[1:]
            == regressor_b.model.toDebugString.splitlines()[1:]
        )

    def test_fits_all_trees_and_applies_learning_rate_to_each(self, rows):
        step_df = rows.selectExpr("double(a > 0) AS x", "if(a > 0, 100D, 0D) AS y")
        model = BoostedRegressor.fit(
            step_df,
            ["x"],
            "y",
            BoostingConfig(n_trees=3, max_depth=1, learning_rate=0.1),
        )
        assert model.model.getNumTrees == 3
        assert model.transform_in_stages(step_df).where(
            "x = 1"
        ).first().predictions == pytest.approx([10, 19, 27.1])
        assert model.transform(step_df).agg(F.max("prediction")).first()[
            0
        ] == pytest.approx(27.1)

    def test_staged_predictions_match_truncated_ensembles(self, rows):
        train_df = materialize_for_training(rows, ["id"])
        model, small_model = (
            BoostedRegressor.fit(train_df, FEATURES, "y", replace(SETTINGS, n_trees=n))
            for n in (4, 2)
        )
        staged_df = to_pandas(model.transform_in_stages(rows))
        matrix = staged_df[FEATURES].to_numpy()
        staged_predictions = np.stack(staged_df["predictions"])
        truncated_predictions = [
            model.trees.first(n_trees).predict(matrix) for n_trees in range(1, 5)
        ]
        np.testing.assert_allclose(
            staged_predictions, np.column_stack(truncated_predictions), atol=1e-12
        )
        np.testing.assert_allclose(
            staged_predictions[:, 1], small_model.trees.predict(matrix), atol=1e-12
        )

    @pytest.mark.parametrize(
        ("curve", "expected_fits", "n_searched"),
        [
            ([5, 5, 6, 1, 0], [6], 3),
            ([9, 8, 7, 7.5, 6, 6, 7, 1], [6, 12], 7),
            (range(20, 0, -1), [6, 12, 15], 15),
        ],
    )
    def test_stops_early_when_patience_is_exhausted(
        self, curve, expected_fits, n_searched
    ):
        tree_counts = []

        def fit(config):
            tree_counts.append(config.n_trees)
            return config.n_trees

        _, losses = fit_with_early_stopping(
            replace(SETTINGS, n_trees=15, patience=2),
            fit,
            lambda n_trees: list(curve[:n_trees]),
        )
        assert (tree_counts, losses) == (expected_fits, list(curve[:n_searched]))


class TestMetrics:
    def test_forecast_errors_match_hand_computed_values(self, spark):
        df = literal_table(
            spark, [(100, 110), (200, 190), (300, 330)], "actual int, predicted int"
        )
        result = df.agg(*metrics.forecast_errors("actual", "predicted")).first()
        assert tuple(result) == pytest.approx(
            (3, 16.6667, 19.1485, 0.945, 0.083333, 8.3333), rel=1e-5
        )

    def test_classification_metrics_with_tied_and_extreme_scores(self, spark):
        scored_df = literal_table(
            spark,
            [(1.0, 1), (0.5, 1), (0.5, 0), (0.0, 0), (0.0, 1)],
            "score double, y int",
        )
        result = metrics.classification_metrics(scored_df, "score", "y").first()
        assert (
            result.precision_at_half,
            result.recall_at_half,
            result.f1_at_half,
        ) == pytest.approx((1, 1 / 3, 0.5))
        assert (result.roc_auc, result.average_precision) == pytest.approx(
            (4 / 6, (1 + 2 / 3 + 3 / 5) / 3)
        )
        assert result.log_loss == pytest.approx(
            (2 * math.log(2) + 15 * math.log(10)) / 5
        )

    def test_selects_lowest_threshold_on_f1_ties(self, spark):
        scored_df = literal_table(
            spark, [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)], "score double, y int"
        )
        best_rows = (
            metrics.precision_recall_curve(scored_df, "score", "y")
            .where("is_best")
            .collect()
        )
        assert [(row.threshold, row.f1) for row in best_rows] == [(0.3, 2 / 3)]


class TestPropensity:
    def test_truncated_classifier_matches_model_trained_with_fewer_trees(
        self, rows, tmp_path
    ):
        labelled_df = assemble_features(rows, FEATURES).withColumn(
            "label", (col("a") * col("b") > 0).cast("int")
        )
        full_model, small_model = (
            GBTClassifier(**replace(SETTINGS, n_trees=n).mllib_parameters()).fit(
                labelled_df
            )
            for n in (4, 2)
        )
        truncate_ensemble(full_model, 2).save(str(tmp_path / "cut"))
        truncated_model = GBTClassificationModel.load(str(tmp_path / "cut"))
        assert truncated_model.getNumTrees == 2
        assert (
            truncated_model.transform(labelled_df).collect()
            == small_model.transform(labelled_df).collect()
        )
        np.testing.assert_allclose(
            truncated_model.featureImportances.values,
            small_model.featureImportances.values,
        )
