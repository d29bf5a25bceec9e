"""Test the time series window functions against pandas."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_samp

from ledgerloom.operators.rows import literal_table
from ledgerloom.operators.series import (
    Series,
    find_label_runs,
    find_missing_days,
    with_exponential_averages,
)
from tests.helpers import to_pandas

SERIES = Series(("store",), "day")
START_DATE = date(2000, 1, 1)


@pytest.fixture(scope="module")
def rows(spark):
    """Return series of 1, 7 and 6,500 rows with date gaps. The longest spans several exponential average blocks."""
    rng = np.random.default_rng(3)
    records = [
        (store, START_DATE + timedelta(2 * index), float(rng.normal(1e6, 5e5)))
        for store, length in enumerate((1, 7, 6_500))
        for index in range(length)
    ]
    return literal_table(spark, records, "store int, day date, y double").repartition(4)


@pytest.mark.parametrize(
    ("in_spark", "in_pandas"),
    [
        (lambda: SERIES.lag("y", 3), lambda y: y.shift(3)),
        (lambda: SERIES.backfilled_lag("y", 7), lambda y: y.shift(7).bfill()),
        (
            lambda: SERIES.trailing(avg, "y", 30, min_values=5),
            lambda y: y.rolling(30, min_periods=5).mean(),
        ),
        (
            lambda: SERIES.prior(stddev_samp, "y", 14),
            lambda y: y.shift().rolling(14, min_periods=1).std(),
        ),
        (
            lambda: SERIES.centred(avg, "y", 30),
            lambda y: y.rolling(30, center=True, min_periods=1).mean(),
        ),
        (
            lambda: SERIES.centred(F.max, "y", 5),
            lambda y: y.rolling(5, center=True, min_periods=1).max(),
        ),
    ],
)
def test_window_functions_match_pandas(rows, in_spark, in_pandas):
    result = to_pandas(rows.withColumn("out", in_spark()), "store", "day")
    np.testing.assert_allclose(
        result["out"], result.groupby("store")["y"].transform(in_pandas), rtol=1e-9
    )


def test_exponential_averages_match_pandas_ewm_on_long_series(rows):
    spans = {f"span_{span}": span for span in (2, 7, 30, 365)}
    result = to_pandas(
        with_exponential_averages(rows, SERIES, "y", spans), "store", "day"
    )
    for name, span in spans.items():
        expected = result.groupby("store")["y"].ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(result[name], expected, rtol=1e-11, atol=1e-6)


def test_table_without_partition_keys_is_single_series(spark):
    df = literal_table(
        spark,
        [(START_DATE + timedelta(offset),) for offset in (0, 1, 4, 6)],
        "day date",
    )
    gaps = to_pandas(find_missing_days(df, Series((), "day")), "missing_date")[
        "missing_date"
    ]
    assert gaps.tolist() == [START_DATE + timedelta(offset) for offset in (2, 3, 5)]


def test_consecutive_equal_labels_are_grouped_into_runs(spark):
    labels = ["a", "a", None, None, "b", "a"]
    records = [
        (1, START_DATE + timedelta(index), label) for index, label in enumerate(labels)
    ]
    df = literal_table(spark, records, "store int, day date, zone string")
    runs = to_pandas(find_label_runs(df, SERIES, "zone"), "start_date")
    assert list(zip(runs["zone"], runs["n_days"])) == [
        ("a", 2),
        (None, 2),
        ("b", 1),
        ("a", 1),
    ]
    assert (
        pd.to_timedelta(runs["end_date"] - runs["start_date"]).dt.days + 1
    ).tolist() == runs["n_days"].tolist()
