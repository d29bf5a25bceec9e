from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import bround, lit

from ledgerloom import Timeline
from ledgerloom.functions import calendar, labels, money, numeric
from tests.helpers import evaluate


def test_ratio_returns_null_for_zero_divisor(spark):
    assert evaluate(spark, numeric.ratio(lit(6), "x"), [3, 0, None], "int") == [
        2.0,
        None,
        None,
    ]


def test_clip_preserves_null(spark):
    assert evaluate(spark, numeric.clip("x", 0, 10), [-1, 5, 11, None], "int") == [
        0,
        5,
        10,
        None,
    ]


def test_nan_is_converted_to_null(spark):
    assert evaluate(spark, numeric.nan_to_null("x"), [float("nan"), 1.0], "double") == [
        None,
        1.0,
    ]


def test_margins_round_half_even_on_exact_ties(spark):
    costs = [Decimal("1.7531"), Decimal("1.7529"), None]
    margin = bround(money.margin(lit(Decimal(2)), "x"), 4)
    assert evaluate(spark, margin, costs, "decimal(18,4)") == [0.1234, 0.1236, None]


def test_bucketize_includes_upper_bound(spark):
    bucket = labels.bucketize("x", (-1, 4, 9, 60), "abc")
    assert evaluate(spark, bucket, [-1, 0, 4, 5, 9, 10, 60, 61, None], "int") == [
        None,
        *"aabbcc",
        None,
        None,
    ]


def test_domain_rank_follows_declared_order(spark):
    rank = labels.domain_rank("x", ("S", "M", "L"))
    assert evaluate(spark, rank, ["L", "S", "m", None], "string") == [3, 1, None, None]


def test_lookup_falls_back_to_default(spark):
    assert evaluate(spark, labels.lookup("x", {1: 0.5}, 0.9), [1, 2, None], "int") == [
        0.5,
        0.9,
        0.9,
    ]
    assert evaluate(spark, labels.lookup("x", {}, 0.9), [1], "int") == [0.9]


def test_parse_day_accepts_only_complete_valid_dates(spark):
    valid = ["2020-02-29", "2020-02-29 13:45:00"]
    invalid = ["2021-02-29", "2020-2-9", " 2020-02-29", "0000-01-01", "soon", "", None]
    assert (
        evaluate(spark, calendar.parse_day("x"), valid + invalid, "string")
        == [date(2020, 2, 29)] * 2 + [None] * 7
    )


def test_event_days_include_all_overlapping_events():
    new_years_eve = [
        day
        for day in calendar.list_event_days()
        if day.event_date == date(2019, 12, 31)
    ]
    assert {(day.event_name, day.day_offset) for day in new_years_eve} == {
        ("year_end", 0),
        ("new_year", -1),
    }


def test_rejects_dates_beyond_event_calendar():
    calendar.validate_calendar_coverage(date(2025, 12, 31))
    with pytest.raises(ValueError, match="TET_DATES"):
        calendar.validate_calendar_coverage(date(2026, 1, 1))


def test_timeline_rejects_dates_out_of_order():
    assert Timeline().forecast_end == date(2024, 7, 1)
    assert Timeline().ending_on(date(2022, 3, 1)).validation_end == date(2022, 3, 1)
    with pytest.raises(ValueError):
        Timeline(train_end=date(2022, 7, 1))
