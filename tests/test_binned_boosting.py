from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from ledgerloom.models import training
from ledgerloom.models.training import BoostedRegressor, BoostingConfig
from ledgerloom.sources.storage import materialize
from tests.helpers import to_pandas

FEATURES = ["a", "b", "c", "weekday", "flag", "constant"]
SETTINGS = BoostingConfig(
    n_trees=3,
    max_depth=4,
    learning_rate=0.3,
    row_sample=0.8,
    column_sample=0.6,
    min_leaf_rows=20,
)


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "randn(1) a",
        "randn(20) b",
        "rand(300) c",
        "double(id % 7) weekday",
        "double(id % 5 = 0) flag",
    )
    random_df = materialize(
        spark.range(0, 8000, 1, 4).selectExpr(
            "id", *columns, "1D constant", "randn(4000) noise"
        )
    )
    return random_df.where("id NOT BETWEEN 2000 AND 3999").selectExpr(
        "*", "a * b + c * weekday + flag + noise AS y"
    )


def assert_matches_mllib_trees(df, config, monkeypatch):
    expected = BoostedRegressor.fit(df, FEATURES, "y", config)
    monkeypatch.setattr(training, "MANY_ROWS", 1000)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("many rows were fitted one by one")
    )
    n_cached = df.sparkSession._jsc.getPersistentRDDs().size()
    actual = BoostedRegressor.fit(df, FEATURES, "y", config)

    assert df.sparkSession._jsc.getPersistentRDDs().size() <= n_cached
    for name in ("roots", "feature", "threshold", "left", "right", "cover"):
        np.testing.assert_array_equal(
            getattr(actual.trees, name), getattr(expected.trees, name)
        )
    np.testing.assert_allclose(
        actual.trees.value, expected.trees.value, rtol=0, atol=1e-10
    )
    predictions = (
        to_pandas(model.transform(df), "id")["prediction"]
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*predictions, rtol=0, atol=1e-10)


@pytest.mark.parametrize(
    "changes",
    [{}, {"row_sample": 1.0, "column_sample": 1.0}, {"max_depth": 8, "seed": 2024}],
)
def test_binned_boosting_matches_mllib_on_large_input(rows, changes, monkeypatch):
    assert_matches_mllib_trees(rows, replace(SETTINGS, **changes), monkeypatch)


def test_constant_target_produces_no_splits(rows, monkeypatch):
    assert_matches_mllib_trees(
        rows.drop("y").selectExpr("*", "3D y"), SETTINGS, monkeypatch
    )
