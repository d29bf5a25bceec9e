"""Window functions for grouped daily time series.

Each series has at most one row per day, so window partition size is bounded by the date range, not by sales volume.
Offsets are measured in rows, not days, so missing days are skipped.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    first,
    floor,
    last,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from ledgerloom.functions.numeric import ColumnOrName, as_double

Aggregate = Callable[[ColumnOrName], Column]


@dataclass(frozen=True)
class Series:
    """The partition keys and date column of a time series. With no keys, the table is a single series."""

    keys: tuple[str, ...]
    day: str

    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.day)

    def whole(self, aggregate: Column) -> Column:
        """Aggregate over all rows of the series."""
        return aggregate.over(Window.partitionBy(*self.keys))

    def position(self) -> Column:
        return row_number().over(self.ordered())

    def lag(self, value: ColumnOrName, offset: int) -> Column:
        return F.lag(value, offset).over(self.ordered())

    def backfilled_lag(self, value: ColumnOrName, offset: int) -> Column:
        """Lag `value` by `offset` rows, backfilling the leading nulls with the first value of the series.

        The result stays null if the series is too short to have any lagged value.
        """
        first_value = first(value).over(
            self.ordered().rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce(
            self.lag(value, offset), when(self.whole(count("*")) > offset, first_value)
        )

    def trailing(
        self,
        aggregate: Aggregate,
        value: ColumnOrName,
        window_size: int,
        min_values: int = 1,
    ) -> Column:
        """Aggregate over `window_size` rows ending at the current row; null below `min_values` non-null values."""
        window = self.ordered().rowsBetween(1 - window_size, 0)
        result = aggregate(value).over(window)
        return (
            result
            if min_values <= 1
            else when(count(value).over(window) >= min_values, result)
        )

    def prior(
        self, aggregate: Aggregate, value: ColumnOrName, window_size: int
    ) -> Column:
        """Aggregate over the previous `window_size` rows, excluding the current row to avoid target leakage."""
        return aggregate(value).over(self.ordered().rowsBetween(-window_size, -1))

    def centred(
        self, aggregate: Aggregate, value: ColumnOrName, window_size: int
    ) -> Column:
        """Aggregate over a centred window of `window_size` rows. An even-sized window has one extra preceding row."""
        return aggregate(value).over(
            self.ordered().rowsBetween(-(window_size // 2), (window_size - 1) // 2)
        )


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Build a generator for `select` that emits one row per day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(start_date, end_date, expr("INTERVAL 1 DAY")))


def find_missing_days(
    df: DataFrame, series: Series, output_column: str = "missing_date"
) -> DataFrame:
    """Return the dates missing between the first and last row of each series."""
    gaps_df = df.select(
        *series.keys,
        date_add(series.lag(series.day, 1), 1).alias("gap_start"),
        date_sub(series.day, 1).alias("gap_end"),
    ).filter(col("gap_start") <= col("gap_end"))
    return gaps_df.select(
        *series.keys, explode_date_range("gap_start", "gap_end").alias(output_column)
    )


def find_label_runs(df: DataFrame, series: Series, label_column: str) -> DataFrame:
    """Return the start date, end date and length of each run of consecutive rows with the same label."""
    label_changed = ~col(label_column).eqNullSafe(series.lag(label_column, 1))
    runs_df = df.withColumn("_run", count_if(label_changed).over(series.ordered()))
    return (
        runs_df.groupBy(*series.keys, "_run", label_column)
        .agg(
            F.min(series.day).alias("start_date"),
            F.max(series.day).alias("end_date"),
            count("*").alias("n_days"),
        )
        .select(*series.keys, "start_date", "end_date", label_column, "n_days")
    )


def smoothing_factor(span: int) -> float:
    """Return alpha, the weight of the latest value in an exponential moving average."""
    if span < 2:
        raise ValueError("an exponential average needs a span of at least 2")
    return 2 / (span + 1)


def with_exponential_averages(
    df: DataFrame, series: Series, column: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add one exponential moving average (EMA) per entry in `spans`. `column` must not contain nulls.

    Each EMA starts at the first value, includes the current row and uses alpha = 2 / (span + 1). The recurrence is
    computed as a running sum weighted by decay^-position and rescaled by decay^position. Because the weights would
    overflow on a long series, the sum is computed in blocks, each carrying over the previous block's final value.
    Blocks are long enough that older contributions are negligible in double precision.
    """
    position = col("_position")
    value = as_double(column)
    block_emas, full_emas = {}, {}
    for name, span in spans.items():
        alpha = smoothing_factor(span)
        block_size = _block_rows(alpha)
        offset = position % block_size
        decay_weight = F.pow(1 - alpha, offset)
        block_window = Window.partitionBy(
            *series.keys, floor(position / block_size)
        ).orderBy(series.day)
        term = when(position == 0, value).otherwise(value * alpha) / decay_weight
        block_emas[name] = (
            F.sum(term).over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            * decay_weight
        )

        block_end_ema = last(
            when(offset == block_size - 1, col(name)), ignorenulls=True
        )
        previous_block_ema = block_end_ema.over(
            series.ordered().rowsBetween(Window.unboundedPreceding, -1)
        )
        full_emas[name] = col(name) + zeroifnull(previous_block_ema) * decay_weight * (
            1 - alpha
        )
    indexed_df = df.withColumn("_position", series.position() - 1)
    return indexed_df.withColumns(block_emas).withColumns(full_emas).drop("_position")


def _block_rows(alpha: float) -> int:
    """Return a block size over which weights decay by e^100 to e^600. Typical spans get 2,048, so share one sort."""
    decay_rate = -math.log1p(-alpha)
    return min(max(2048, math.ceil(100 / decay_rate)), math.floor(600 / decay_rate))
