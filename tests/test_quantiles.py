import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerloom.operators.quantiles import (
    exact_quantile,
    exact_quantiles,
    order_statistics,
    quantile_bins,
)
from ledgerloom.operators.rows import literal_table

PROBABILITIES = (0, 0.1, 0.25, 0.5, 0.6, 0.95, 1)


def make_numbers_df(spark, values):
    return literal_table(spark, enumerate(values), "id bigint, x double").repartition(3)


def compute_bins(spark, values):
    df = make_numbers_df(spark, values)
    return [
        row.bin
        for row in df.withColumn("bin", quantile_bins(df, ["x"], "id")["x"])
        .orderBy("id")
        .collect()
    ]


@given(
    values=st.lists(
        st.floats(-1e300, 1e300) | st.integers(-3, 3).map(float),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_match_numpy(spark, values):
    actual = exact_quantiles(make_numbers_df(spark, values), ["x"], PROBABILITIES)["x"]
    np.testing.assert_allclose(
        actual, np.quantile(values, PROBABILITIES), atol=1e-12 * max(map(abs, values))
    )


def test_quantile_distinguishes_values_in_same_initial_bucket(spark):
    clustered = [1e9 + step * 2.0**-22 for step in range(2_000)] + [1e9 + 1e6, -5.0]
    assert exact_quantile(
        make_numbers_df(spark, clustered), "x", 0.37
    ) == pytest.approx(np.quantile(clustered, 0.37), abs=2.0**-23)


def test_null_and_nan_are_skipped(spark):
    assert (
        exact_quantile(make_numbers_df(spark, [None, math.nan, 1.0, 3.0]), "x", 0.5)
        == 2
    )
    assert exact_quantile(make_numbers_df(spark, [None, math.nan]), "x", 0.5) is None


def test_weights_are_equivalent_to_repeated_rows(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(1000, 1, 300)
    weights = rng.integers(1, 50, 300)
    df = literal_table(
        spark, zip(values.tolist(), weights.tolist()), "x double, n bigint"
    )
    expected = np.quantile(values.repeat(weights), PROBABILITIES)
    np.testing.assert_allclose(
        exact_quantiles(df, ["x"], PROBABILITIES, weight="n")["x"], expected, rtol=1e-14
    )


def test_integers_stay_exact_beyond_double_precision(spark):
    actual = order_statistics(
        spark.range(2**62, 2**62 + 100_000), {"id": col("id")}, lambda *_: [77_777]
    )
    assert actual["id"].at_rank == {77_777: 2**62 + 77_777}


def test_out_of_range_probability_raises(spark):
    with pytest.raises(ValueError):
        exact_quantile(make_numbers_df(spark, [1.0]), "x", 1.5)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 1, 1, 1, 1, 1, 2, 3, 4, 5], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
        ([4], [1]),
        ([4, None, 4], [1, None, 5]),
    ],
)
def test_quantile_bins_match_hand_computed_values(spark, values, expected):
    assert compute_bins(spark, values) == expected


@given(values=st.lists(st.integers(0, 1), min_size=8, max_size=50))
def test_tied_values_are_binned_by_rank(spark, values):
    ranks = np.argsort(np.argsort(values, kind="stable"))
    assert compute_bins(spark, values) == [
        max(1, math.ceil(Fraction(5 * int(rank), len(values) - 1))) for rank in ranks
    ]
