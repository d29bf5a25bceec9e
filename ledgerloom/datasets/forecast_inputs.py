"""Revenue forecast inputs: the historical feature matrix and future covariates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from ledgerloom.datasets.calendar import CALENDAR_FEATURES, calendar_features
from ledgerloom.datasets.daily import with_active_promotions, with_traffic
from ledgerloom.datasets.encoding import cast_features
from ledgerloom.datasets.momentum import MOMENTUM_FEATURES, with_momentum
from ledgerloom.facts.rollups import SALES_SERIES, STORE_DAY, daily_revenue
from ledgerloom.functions.calendar import day_literal, event_flags
from ledgerloom.functions.numeric import as_double, ratio
from ledgerloom.operators.series import explode_date_range
from ledgerloom.operators.summaries import window_aggregate
from ledgerloom.quality.ledger import with_ledger_revenue
from ledgerloom.settings import TIMELINE, Timeline
from ledgerloom.sources.catalog import Catalog

TARGET = "target_revenue"
EVENT_FEATURES = ("is_public_holiday", "is_mega_sale")
DEMAND_FEATURES = ("n_active_promos", "total_sessions", "avg_bounce_rate")

# Same-day sales, units, orders and returns are excluded to avoid leakage: they are unknown at forecast time.
FORECAST_FEATURES = (
    *CALENDAR_FEATURES,
    *MOMENTUM_FEATURES,
    *EVENT_FEATURES,
    *DEMAND_FEATURES,
)


def with_target(daily_df: DataFrame, ledger_df: DataFrame | None) -> DataFrame:
    """Add the target column, using ledger revenue where available and falling back to order line revenue."""
    return with_ledger_revenue(
        daily_df.withColumn(TARGET, col("daily_revenue")), ledger_df, TARGET
    )


def sales_history(tables: Catalog) -> DataFrame:
    """Return the target and the subset of daily dataset columns that the forecast needs."""
    daily_df = with_traffic(
        with_target(daily_revenue(tables), tables.get("daily_ledger")),
        tables["web_traffic"],
    )
    return with_active_promotions(daily_df, "order_date", tables["promotions"])


def build_feature_matrix(
    history_df: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the target and the 46 `FORECAST_FEATURES` as non-null doubles, given daily rows with the target."""
    features_df = with_momentum(
        history_df, SALES_SERIES, TARGET, timeline.train_end
    ).withColumns(calendar_features("order_date") | event_flags("order_date"))
    return cast_features(features_df, FORECAST_FEATURES).select(
        *STORE_DAY, TARGET, *FORECAST_FEATURES
    )


def horizon_days(timeline: Timeline) -> Column:
    """Return a generator expression for `select` that explodes each row into one row per `forecast_date`."""
    return explode_date_range(
        day_literal(timeline.forecast_start), day_literal(timeline.forecast_end)
    ).alias("forecast_date")


def build_future_covariates(
    daily_df: DataFrame,
    timeline: Timeline = TIMELINE,
    planned_promotions: DataFrame | None = None,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Build known and estimated covariates per forecast date for `stores` (default: all with history in `daily_df`).

    Sessions use the store's mean by month and weekday, and bounce rate uses its mean by month. Both fall back to the
    store's overall mean, then to 0. Assumes no active promotions unless `planned_promotions` is provided.
    """
    month = F.month("forecast_date")
    weekday = F.weekday("forecast_date")
    flags = event_flags("forecast_date")
    sessions = coalesce(
        try_element_at("sessions_by_slot", month * 10 + weekday), "usual_sessions"
    )
    bounce_rate = coalesce(try_element_at("bounce_by_month", month), "usual_bounce")
    profiles_df = _build_traffic_profiles(
        daily_df.filter(col("order_date") <= day_literal(timeline.history_end))
    )
    if stores is not None:
        profiles_df = stores.join(profiles_df, "store_id", "left")
    covariates_df = profiles_df.select("*", horizon_days(timeline)).select(
        "store_id",
        "forecast_date",
        weekday.alias("day_of_week"),
        *(flags[name].alias(name) for name in EVENT_FEATURES),
        lit(0).cast("long").alias("n_active_promos"),
        zeroifnull(sessions).alias("total_sessions"),
        zeroifnull(bounce_rate).alias("avg_bounce_rate"),
    )
    if planned_promotions is None:
        return covariates_df
    with_promos_df = with_active_promotions(
        covariates_df.drop("n_active_promos"), "forecast_date", planned_promotions
    )
    return with_promos_df.select(*covariates_df.columns)


def _build_traffic_profiles(history_df: DataFrame) -> DataFrame:
    """Return one row per store with mean sessions by month and weekday, and mean bounce rate by month."""
    order_date = col("order_date")
    totals_df = history_df.groupBy(
        "store_id",
        F.month(order_date).alias("month"),
        F.weekday(order_date).alias("weekday"),
    ).agg(
        F.sum(as_double("total_sessions")).alias("sessions"),
        count("*").alias("n_days"),
        F.sum("avg_bounce_rate").alias("bounce"),
        count("avg_bounce_rate").alias("n_measured"),
    )
    monthly_sums = (
        window_aggregate(F.sum(name), ["store_id", "month"])
        for name in ("bounce", "n_measured")
    )
    sessions_entry = struct(
        col("month") * 10 + col("weekday"), ratio("sessions", "n_days")
    )
    return (
        totals_df.withColumn("month_bounce", ratio(*monthly_sums))
        .groupBy("store_id")
        .agg(
            map_from_entries(collect_list(sessions_entry)).alias("sessions_by_slot"),
            map_from_entries(collect_set(struct("month", "month_bounce"))).alias(
                "bounce_by_month"
            ),
            ratio(F.sum("sessions"), F.sum("n_days")).alias("usual_sessions"),
            ratio(F.sum("bounce"), F.sum("n_measured")).alias("usual_bounce"),
        )
    )
