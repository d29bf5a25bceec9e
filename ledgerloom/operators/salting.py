"""Key salting for skewed joins.

Spark detects join skew from compressed partition sizes. That misses duplicate rows, which compress to almost nothing,
and narrow rows that become wide after the join. This module detects hot keys up front, distributes their rows across
salt values, and replicates the matching lookup rows once per salt. Tables without hot keys are left unchanged.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.session import task_slots

SALT = "_salt"

# A value must exceed this share of rows to be hot, which limits each key to at most 1,000 hot values.
HOT_KEY_MIN_SHARE = 0.001
SAMPLE_ROWS = 200_000

# Skip skew detection below this size: even a single task can process a third of the table in seconds.
MIN_BYTES = 16 * 2**20


def salt_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `SALT` column if any of the integer `keys` has hot values, and list them in the column metadata.

    `df` is scanned eagerly. Sampling affects only how rows are distributed, never which rows are returned.
    """
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < MIN_BYTES:
        return df
    n_salts = task_slots(df.sparkSession)
    hot_keys = find_hot_keys(df, keys, min_share=max(HOT_KEY_MIN_SHARE, 1 / n_salts))
    if not hot_keys:
        return df
    salt = pmod(_stable_row_id(df), n_salts).cast("int")
    return df.select(
        "*", salt.alias(SALT, metadata={"hot": hot_keys, "n_salts": n_salts})
    )


def _stable_row_id(df: DataFrame) -> Column:
    """Return a numeric row ID that is stable across task retries.

    The Parquet row index distinguishes even duplicate rows. Other sources fall back to a hash of the row's content.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return xxhash64(*df.columns)
    return col("_metadata.row_index")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> dict[str, list[int]]:
    """Map each skewed key column to the values that occur in more than `min_share` of the sampled rows.

    A key whose null share exceeds the threshold is also included, but null is omitted from its list of values.
    """
    n_rows = df.count()
    n_sampled = min(n_rows, SAMPLE_ROWS)
    sample_df = df.select(*keys).sample(n_sampled / max(n_rows, 1), seed=0)
    counts_df = (
        sample_df.unpivot([], list(keys), "key", "value")
        .groupBy("key", "value")
        .count()
    )
    hot_keys: dict[str, list[int]] = {}
    for key, value, _ in counts_df.filter(
        col("count") > min_share * n_sampled
    ).collect():
        hot_keys[key] = sorted({*hot_keys.get(key, ()), value} - {None})
    return hot_keys


def drop_salt_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by salting and salted joins."""
    return df.drop(*(name for name in df.columns if name.startswith(SALT)))


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, using a salted join if `fact_df` is salted on those keys.

    The join's salt column stays in the result so that a subsequent join on the same keys avoids another shuffle.
    """
    salt_metadata = (
        fact_df.schema[SALT].metadata if SALT in fact_df.columns else {"hot": {}}
    )
    if not salt_metadata["hot"].keys() >= set(keys):
        return fact_df.join(lookup_df, list(keys), "left")
    is_hot = reduce(
        and_, (isnull(key) | col(key).isin(salt_metadata["hot"][key]) for key in keys)
    )
    salt_column = "_".join([SALT, *keys])
    if salt_column not in fact_df.columns:
        fact_df = fact_df.withColumn(salt_column, when(is_hot, col(SALT)).otherwise(0))
    salts = sequence(lit(0), when(is_hot, salt_metadata["n_salts"] - 1).otherwise(0))
    return fact_df.join(
        lookup_df.withColumn(salt_column, explode(salts)), [*keys, salt_column], "left"
    )
