"""Helpers for creating, combining, reshaping, deduplicating and sampling rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.summaries import top_k
from ledgerloom.session import task_slots


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or findings, whose size is known to the optimizer.

    Using Arrow embeds the rows in the query plan; a plain list would be read by Python workers on every use.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def stack(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator for `select` that expands each input row into one row per name-to-value mapping.

    Values are columns or literals, with one type per name. Use it to compute several breakdowns in one scan, or to
    unpivot a wide aggregate into a report.
    """
    rows = list(rows)
    values = (lit(row[name]) for row in rows for name in rows[0])
    return F.stack(lit(len(rows)), *values).alias(*rows[0])


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is expensive relative to the input size.

    Spark sizes partitions by bytes, so a small table would otherwise run on very few tasks.
    """
    return df.repartition(task_slots(df.sparkSession), *keys)


def deduplicate_with_counts(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Deduplicate rows and count the occurrences of each. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))


def find_constant_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate columns that have exactly one distinct non-null value."""
    existing_columns = [name for name in candidates if name in df.columns]
    if not existing_columns:
        return []
    is_constant = df.agg(
        *((F.min(name) == F.max(name)).alias(name) for name in existing_columns)
    ).first()
    return [name for name in existing_columns if is_constant[name]]


def seeded_sample(
    df: DataFrame, key: str, size: int, seed: int, rank_column: str = "draw_no"
) -> DataFrame:
    """Sample `size` rows without replacement, numbered in sampling order. `key` must be unique.

    Rows are ordered by the MD5 digest of the key concatenated with the seed, so the sample is reproducible regardless
    of input partitioning or query engine.
    """
    digest = md5(concat(col(key).cast("string"), lit(str(seed))))
    return top_k(
        df.withColumn("_digest", digest), ["_digest", key], size, rank_column
    ).drop("_digest")
