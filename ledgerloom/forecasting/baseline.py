"""Naive and seasonal baseline forecasts that more complex models must outperform to justify their cost."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    map_from_entries,
    max_by,
    median,
    min_by,
    percentile,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ledgerloom.datasets.forecast_inputs import horizon_days
from ledgerloom.datasets.splits import VALIDATION, split_by_date
from ledgerloom.facts.rollups import LEDGER_SERIES
from ledgerloom.functions.calendar import day_literal, month_day, year_end
from ledgerloom.functions.numeric import as_double, ratio
from ledgerloom.models.metrics import forecast_errors
from ledgerloom.operators.joins import join_aggregated_by_label
from ledgerloom.operators.rows import stack, union_all
from ledgerloom.settings import TIMELINE, Timeline
from ledgerloom.sources.storage import materialize

MEASURES = ("revenue", "cogs")

# Minimum sample size for a reliable per-store prediction interval. Below this, fall back to other stores' errors.
MIN_BACKTEST_DAYS = 30


def evaluate_naive_forecast(
    ledger_df: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute per-store validation errors for a naive forecast that repeats the previous ledger row's revenue."""
    history_df = ledger_df.filter(
        col("ledger_date") <= day_literal(timeline.validation_end)
    )
    return (
        history_df.withColumn("forecast", LEDGER_SERIES.lag("revenue", 1))
        .filter(
            (split_by_date("ledger_date", timeline) == VALIDATION)
            & isnotnull("forecast")
        )
        .groupBy("store_id")
        .agg(*forecast_errors("revenue", "forecast"))
    )


def fit_seasonal_baseline(ledger_df: DataFrame, base_year: int) -> DataFrame:
    """Fit the baseline, returning one row per store with data in all twelve months of `base_year`. For each measure:

    - `_level`: the base year total divided by 365;
    - `_growth`: the compound annual growth factor since the first complete year, or 1 if it cannot be estimated;
    - `_profile`: a map from month and day to the seasonal index (daily value / yearly mean), averaged across years.
    """
    year_window = Window.partitionBy("store_id", "year_no")
    month_bitmask = bit_or(expr("shiftleft(1, month(ledger_date))")).over(year_window)
    # Every window and aggregation below is keyed by store, so this repartition is the only shuffle.
    daily_df = (
        ledger_df.filter(col("ledger_date") <= year_end(base_year))
        .repartition("store_id")
        .withColumn("year_no", F.year("ledger_date"))
        .withColumns(
            {
                "full_year": when(bit_count(month_bitmask) == 12, col("year_no")),
                **{
                    f"{measure}_total": as_double(F.sum(measure).over(year_window))
                    for measure in MEASURES
                },
                "n_days": count("*").over(year_window),
            }
        )
    )
    day_aggs = [
        F.min("full_year").alias("first_year"),
        F.max("full_year").alias("last_year"),
    ]
    store_aggs = [F.max("last_year").alias("base_year")]
    for measure in MEASURES:
        day_aggs += [
            avg(ratio(measure, col(f"{measure}_total") / col("n_days"))).alias(
                f"{measure}_relative"
            ),
            min_by(f"{measure}_total", "full_year").alias(f"{measure}_first"),
            max_by(f"{measure}_total", "full_year").alias(f"{measure}_last"),
        ]
        first_total = min_by(f"{measure}_first", "first_year")
        last_total = max_by(f"{measure}_last", "last_year")
        growth = F.pow(
            ratio(last_total, first_total),
            ratio(lit(1), base_year - F.min("first_year")),
        )
        store_aggs += [
            (last_total / 365).alias(f"{measure}_level"),
            coalesce(
                when((first_total > 0) & (last_total > 0), growth), lit(1.0)
            ).alias(f"{measure}_growth"),
            map_from_entries(
                collect_list(struct("month_day", f"{measure}_relative"))
            ).alias(f"{measure}_profile"),
        ]
    return (
        daily_df.groupBy("store_id", month_day("ledger_date").alias("month_day"))
        .agg(*day_aggs)
        .groupBy("store_id")
        .agg(*store_aggs)
        .filter(col("base_year") == base_year)
    )


def _predict_measure(measure: str, date_col: str) -> Column:
    trend = col(f"{measure}_level") * F.pow(
        f"{measure}_growth", F.year(date_col) - col("base_year")
    )
    return trend * coalesce(
        try_element_at(f"{measure}_profile", month_day(date_col)), lit(1.0)
    )


def forecast_seasonal_baseline(
    ledger_df: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Forecast revenue and cost over the horizon as level * growth * profile, for stores with a complete last year."""
    params_df = fit_seasonal_baseline(ledger_df, timeline.forecast_start.year - 1)
    return params_df.select("*", horizon_days(timeline)).select(
        "store_id",
        "forecast_date",
        *(
            bround(_predict_measure(measure, "forecast_date"), 2).alias(measure)
            for measure in MEASURES
        ),
    )


def backtest(
    ledger_df: DataFrame, base_years: Sequence[int], first_year: int, last_year: int
) -> DataFrame:
    """Compute baseline errors from `first_year` through `last_year` per store, measure and base year.

    A base year before this period gives out-of-sample errors; one within it gives best-case, in-sample errors.
    """
    params_df = union_all(fit_seasonal_baseline(ledger_df, year) for year in base_years)
    ledger_date = col("ledger_date")
    eval_df = ledger_df.filter(
        (ledger_date > year_end(first_year - 1)) & (ledger_date <= year_end(last_year))
    ).join(params_df, "store_id")
    stacked_measures = stack(
        {
            "measure": measure,
            "growth": col(f"{measure}_growth"),
            "actual": col(measure),
            "predicted": _predict_measure(measure, "ledger_date"),
        }
        for measure in MEASURES
    )
    return (
        eval_df.select("store_id", "base_year", stacked_measures)
        .groupBy("store_id", "measure", "base_year", "growth")
        .agg(*forecast_errors("actual", "predicted"))
        .drop("rmse", "r2")
    )


def forecast_with_intervals(
    ledger_df: DataFrame, timeline: Timeline = TIMELINE, coverage: float = 0.8
) -> DataFrame:
    """Return the baseline revenue forecast with prediction intervals at the nominal `coverage`.

    Runs a rolling-origin backtest from each year end within one horizon of the end of history. Bounds use quantiles of
    actual / predicted revenue per store and number of years ahead. Stores with insufficient history fall back to the
    median quantiles of the other stores. Bounds are null only if no store has enough history.
    """
    last_year = timeline.forecast_start.year - 1
    ledger_date = col("ledger_date")
    predicted = _predict_measure("revenue", "ledger_date")
    origin_years = range(last_year - math.ceil(timeline.horizon_days / 365), last_year)
    days_ahead = datediff(ledger_date, make_date("base_year", lit(12), lit(31)))
    ratio_quantiles = percentile(
        ratio("revenue", predicted), [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    quantiles_df = materialize(
        ledger_df.filter(
            (ledger_date > year_end(origin_years[0]))
            & (ledger_date <= day_literal(timeline.history_end))
        )
        .join(
            union_all(fit_seasonal_baseline(ledger_df, year) for year in origin_years),
            "store_id",
        )
        .filter(days_ahead.between(1, timeline.horizon_days) & (predicted > 0))
        .groupBy(
            "store_id", (F.year(ledger_date) - col("base_year")).alias("years_ahead")
        )
        .agg(count("*").alias("n_days"), ratio_quantiles.alias("ratios"))
        .filter(col("n_days") >= MIN_BACKTEST_DAYS)
    )
    forecast_df = forecast_seasonal_baseline(ledger_df, timeline).drop("cogs")
    intervals_df = forecast_df.withColumn(
        "years_ahead", F.year("forecast_date") - last_year
    )
    median_ratios = array(*(median(col("ratios")[i]) for i in (0, 1))).alias(
        "usual_ratios"
    )
    intervals_df = join_aggregated_by_label(
        intervals_df.join(quantiles_df, ["store_id", "years_ahead"], "left"),
        quantiles_df,
        "years_ahead",
        median_ratios,
    )
    bounds = [col("revenue") * coalesce("ratios", "usual_ratios")[i] for i in (0, 1)]
    point_forecast = when(isnotnull("usual_ratios"), col("revenue"))
    return intervals_df.select(
        *forecast_df.columns,
        least(point_forecast, *bounds).alias("revenue_low"),
        greatest(point_forecast, *bounds).alias("revenue_high"),
        zeroifnull("n_days").alias("n_backtest_days"),
    )
