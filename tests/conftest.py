import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.ml.regression import GBTRegressor

from ledgerloom import Catalog, build_session
from ledgerloom.models import training
from tests.awkward import make_edge_case_tables, write_tables

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

SMALL_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # On a few thousand rows, the JVM's optimizing compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_TABLE_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def grown(monkeypatch):
    """Record the tree count and effective learning rate of every `GBTRegressor` fitted during a test."""
    original_fit, fitted_params = GBTRegressor.fit, []

    def fit_and_record(estimator, df):
        model = original_fit(estimator, df)
        fitted_params.append((model.getNumTrees, 2 * model.getStepSize()))
        return model

    monkeypatch.setattr(GBTRegressor, "fit", fit_and_record)
    return fitted_params


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Catalog.from_parquet(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Catalog.from_parquet(spark, awkward_dir)
