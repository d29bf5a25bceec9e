"""Train/validation/test splits and cross-validation fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from ledgerloom.datasets.daily import TARGETS, YEAR_LAG
from ledgerloom.datasets.encoding import fill_with_mean
from ledgerloom.functions.calendar import day_literal
from ledgerloom.functions.labels import first_match
from ledgerloom.operators.ordering import with_position
from ledgerloom.operators.series import Series
from ledgerloom.settings import SEED, TIMELINE, Timeline

TRAIN = "train"
VALIDATION = "val"
TEST = "test"
STOP = "stop"

LAPSED_AFTER_DAYS = 365


def split_by_date(date_col: str, timeline: Timeline = TIMELINE) -> Column:
    """Return the split name for each date in `date_col`."""
    end_dates = {TRAIN: timeline.train_end, VALIDATION: timeline.validation_end}
    return first_match(
        {
            name: col(date_col) <= day_literal(end_date)
            for name, end_date in end_dates.items()
        },
        TEST,
    )


def split_by_recency(lapsed_after_days: int = LAPSED_AFTER_DAYS) -> Column:
    """Assign customers who had lapsed by the snapshot date to the training set and the rest to the test set."""
    return first_match({TRAIN: col("recency_days") > lapsed_after_days}, TEST)


def in_split(split_name: str) -> Column:
    return col("split_name") == split_name


def split_chronologically(
    daily_df: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Add `split_name` to daily rows that include one-year lag columns. Scans `daily_df` twice.

    Training rows from a store's first year have no one-year lag and are dropped. Later rows are kept, and missing
    lags are imputed with the training mean across all stores.
    """
    lag_cols = [f"{measure}_lag_{YEAR_LAG}" for measure in TARGETS]
    split_df = daily_df.withColumn("split_name", split_by_date("order_date", timeline))
    return fill_with_mean(
        split_df.filter(~in_split(TRAIN) | isnotnull(lag_cols[0])),
        lag_cols,
        fit_on=in_split(TRAIN),
    )


def with_time_block(df: DataFrame, series: Series, n_folds: int) -> DataFrame:
    """Add `time_block`, numbering `n_folds` equal blocks at the end of each series from 1. Earlier rows get block 0.

    Fold f validates on block f and trains on all earlier blocks. Series too short to fill the blocks are dropped.
    """
    n_rows = series.whole(count("*"))
    sized_df = df.withColumns(
        {
            "_later_rows": n_rows - series.position(),
            "_block_rows": floor(n_rows / (n_folds + 1)),
        }
    )
    block = greatest(n_folds - floor(try_divide("_later_rows", "_block_rows")), lit(0))
    return sized_df.filter(col("_block_rows") > 0).select(
        *df.columns, block.cast("int").alias("time_block")
    )


def assign_expanding_folds(
    df: DataFrame, series: Series, n_folds: int = 5
) -> DataFrame:
    """Explode each row into one row per expanding-window fold that uses it, adding `fold` and `fold_role`."""
    block = col("time_block")
    folds = explode(sequence(greatest(block, lit(1)), lit(n_folds)))
    role = first_match({VALIDATION: col("fold") == block}, TRAIN)
    exploded_df = with_time_block(df, series, n_folds).withColumn("fold", folds)
    return exploded_df.select(*df.columns, "fold", role.alias("fold_role"))


def assign_stratified_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` column, with fold sizes differing by at most one within each class.

    Rows in each class are ordered by a seeded hash of the unique `key_col` and assigned round-robin, so the result is
    independent of input order and partitioning.
    """
    ranked_df = with_position(
        df, [label_col, xxhash64(lit(seed), key_col), key_col], "fold"
    )
    return ranked_df.withColumn("fold", ((col("fold") - 1) % n_folds + 1).cast("int"))


def split_for_early_stopping(
    df: DataFrame, key_col: str, label_col: str, seed: int = SEED, every_nth: int = 5
) -> DataFrame:
    """Add `split_name`, holding out a random 1/`every_nth` of each 0/1 class (rounded down) for early stopping."""
    ranked_df = with_position(
        df, [label_col, xxhash64(lit(seed), lit(STOP), key_col), key_col], "_position"
    )
    rank_in_class = (
        col("_position")
        - col(label_col) * ranked_df.filter(col(label_col) == 0).count()
    )
    return ranked_df.select(
        *df.columns,
        first_match({STOP: rank_in_class % every_nth == 0}, TRAIN).alias("split_name"),
    )
