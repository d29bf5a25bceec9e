"""Join sparse results to documents without shuffling the text of unmatched documents.

The right side's join keys are hashed into a fixed-size 8 MB bitmap, which is broadcast as a prefilter. Only rows whose
bit is set go through the join. With tens of millions of keys the bitmap saturates and this degrades to a regular join;
the result is the same at any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

_BUCKETS = 2048
_BITS_PER_BUCKET = 32768


def _split(df: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may have a match in `keys` and rows that definitely do not."""
    bucket = pmod(xxhash64(on), lit(_BUCKETS))
    bit = pmod(shiftright(xxhash64(on), 32), lit(_BITS_PER_BUCKET))
    positions_df = (
        keys.select(bucket.alias("_bucket"), bit.alias("_bit"))
        .distinct()
        .repartition("_bucket")
    )
    bitmaps_df = positions_df.groupBy("_bucket").agg(
        bitmap_construct_agg("_bit").alias("_bitmap")
    )

    byte = conv(
        F.hex(substring("_bitmap", shiftright(bit, 3).cast("int") + 1, lit(1))), 16, 10
    ).cast("int")
    is_set = getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    joined_df = df.join(broadcast(bitmaps_df), bucket == col("_bucket"), "left")
    return joined_df.filter(is_set).select(*df.columns), joined_df.filter(
        ~is_set
    ).select(*df.columns)


def join_matching(left_df: DataFrame, right_df: DataFrame, on: str) -> DataFrame:
    """Inner join with a bitmap prefilter. `right_df` is read twice, so it should be materialised."""
    return _split(left_df, right_df, on)[0].join(right_df, on)


def join_matching_deduplicated(
    left_df: DataFrame, right_df: DataFrame, on: str
) -> DataFrame:
    """Like `join_matching`, but deduplicate `left_df` on the join key."""
    return _split(left_df, right_df, on)[0].dropDuplicates([on]).join(right_df, on)


def sparse_left_join(
    left_df: DataFrame, right_df: DataFrame, on: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left join with a bitmap prefilter.

    If `right_df` is not materialised, pass `keys`, a DataFrame of all its join keys that is cheap to compute.
    """
    candidates_df, unmatched_df = _split(
        left_df, right_df if keys is None else keys, on
    )
    return candidates_df.join(right_df, on, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def sparse_anti_join(left_df: DataFrame, right_df: DataFrame, on: str) -> DataFrame:
    """Left anti join with a bitmap prefilter. `right_df` is read twice, so it should be materialised."""
    candidates_df, unmatched_df = _split(left_df, right_df, on)
    return candidates_df.join(right_df, on, "left_anti").unionByName(unmatched_df)
