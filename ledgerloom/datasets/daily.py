"""Daily features per store: sales, active promotions, calendar, traffic, lags, rolling means and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    greatest,
    lit,
    median,
    zeroifnull,
)

from ledgerloom.facts.rollups import SALES_SERIES, STORE_DAY, daily_sales
from ledgerloom.functions import calendar
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.functions.numeric import nan_to_null, ratio
from ledgerloom.operators.joins import count_active_intervals
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.schemas import BIGINT, DATE, DOUBLE, INT, schema_of

TARGETS = {"revenue": "daily_revenue", "cogs": "daily_cogs"}
SHORT_LAGS = (1, 7, 30)
YEAR_LAG = 365
ROLLING_ROWS = (7, 30)

_ROLLING_COLUMNS = {"revenue": "daily_revenue", "sessions": "total_sessions"}
_DAY_PARTS = ("day_of_week", "month_no", "quarter_no", "year_no", "day_of_year")
_DAY_FLAGS = ("is_weekend", "is_month_end", "is_quarter_end", *calendar.EVENT_FLAGS)

DAILY_SCHEMA = schema_of(
    store_id=BIGINT,
    order_date=DATE,
    **dict.fromkeys(TARGETS.values(), DOUBLE),
    **dict.fromkeys(
        ("total_units_sold", "total_orders", "promo_lines", "n_active_promos"), BIGINT
    ),
    **dict.fromkeys(_DAY_PARTS + _DAY_FLAGS, INT),
    total_sessions=BIGINT,
    avg_bounce_rate=DOUBLE,
    avg_session_dur=DOUBLE,
    **{
        f"{measure}_lag_{offset}": DOUBLE
        for offset in (*SHORT_LAGS, YEAR_LAG)
        for measure in TARGETS
    },
    **{
        f"{measure}_rolling_{window_rows}": DOUBLE
        for window_rows in ROLLING_ROWS
        for measure in _ROLLING_COLUMNS
    },
    daily_returns=BIGINT,
    return_rate=DOUBLE,
)

DAILY_FEATURES = tuple(
    name for name in DAILY_SCHEMA.names if name not in (*STORE_DAY, *TARGETS.values())
)


def with_traffic(daily_df: DataFrame, web_traffic: DataFrame) -> DataFrame:
    """Join daily traffic metrics per store, filling missing sessions with 0 and bounce rates with the store median."""
    daily_traffic = web_traffic.groupBy(
        "store_id", col("traffic_date").alias("order_date")
    ).agg(
        F.sum("sessions").alias("total_sessions"),
        avg(nan_to_null("bounce_rate")).alias("avg_bounce_rate"),
        avg(nan_to_null("avg_session_duration_sec")).alias("avg_session_dur"),
    )
    median_bounce_rate = SALES_SERIES.whole(median("avg_bounce_rate"))
    joined_df = daily_df.join(daily_traffic, STORE_DAY, "left").fillna(
        {"total_sessions": 0}
    )
    return joined_df.withColumn(
        "avg_bounce_rate", coalesce("avg_bounce_rate", median_bounce_rate)
    )


def with_active_promotions(
    daily_df: DataFrame, date_col: str, promotions: DataFrame
) -> DataFrame:
    """Add `n_active_promos`, the number of promotions active on each date."""
    return count_active_intervals(
        daily_df, date_col, promotions, "start_date", "end_date", "n_active_promos"
    )


def year_lags() -> dict[str, Column]:
    """Return revenue and COGS lagged by `YEAR_LAG` rows; null for each store's first `YEAR_LAG` rows."""
    return {
        f"{measure}_lag_{YEAR_LAG}": SALES_SERIES.lag(column, YEAR_LAG)
        for measure, column in TARGETS.items()
    }


def _aggregate_returned_units(tables: Catalog) -> DataFrame:
    """Sum returned units by store and original order date, regardless of order status."""
    returns_by_order = (
        tables["product_returns"]
        .groupBy("order_id")
        .agg(F.sum("return_quantity").alias("units"))
    )
    joined_df = returns_by_order.join(tables["shop_orders"], "order_id")
    return joined_df.groupBy(*STORE_DAY).agg(F.sum("units").alias("daily_returns"))


def build_daily_dataset(tables: Catalog) -> DataFrame:
    """Build a dataset matching `DAILY_SCHEMA`, with one row per store and day with sales."""
    daily_df = cast_amounts_to_double(daily_sales(tables)).join(
        _aggregate_returned_units(tables), STORE_DAY, "left"
    )
    daily_df = with_traffic(daily_df, tables["web_traffic"])
    returned_units = zeroifnull("daily_returns")
    features = {
        **{
            f"{measure}_lag_{offset}": SALES_SERIES.backfilled_lag(column, offset)
            for offset in SHORT_LAGS
            for measure, column in TARGETS.items()
        },
        **year_lags(),
        **{
            f"{measure}_rolling_{window_rows}": SALES_SERIES.prior(
                avg, column, window_rows
            )
            for window_rows in ROLLING_ROWS
            for measure, column in _ROLLING_COLUMNS.items()
        },
        "daily_returns": returned_units,
        "return_rate": bround(
            ratio(returned_units, greatest("total_units_sold", lit(1))), 4
        ),
    }
    date_col = "order_date"
    features_df = with_active_promotions(
        daily_df.withColumns(features), date_col, tables["promotions"]
    )
    dataset = features_df.withColumns(
        calendar.date_parts(date_col)
        | calendar.boundary_flags(date_col)
        | calendar.event_flags(date_col)
    )
    return dataset.select(*DAILY_SCHEMA.names)
