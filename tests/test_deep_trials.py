import numpy as np
import pytest

from ledgerloom.datasets.daily import DAILY_FEATURES
from ledgerloom.forecasting.holdout import HOLDOUT_SEARCH
from ledgerloom.models import training


def test_large_trials_run_concurrently_when_blocks_fit_in_memory(spark, monkeypatch):
    df = spark.range(1_000_000)
    monkeypatch.setattr(training, "_cache_bytes", lambda _: 400_000_000)
    assert training.max_concurrent_fits(df, DAILY_FEATURES) == HOLDOUT_SEARCH.n_trials
    assert training.max_concurrent_fits(df, DAILY_FEATURES, forest_trees=1) == 1
