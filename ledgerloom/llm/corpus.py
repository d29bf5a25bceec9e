"""Shared helpers for document tables, which have `doc_id`, `text` and any number of passthrough columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ledgerloom.session import TUNING, set_defaults

# Python workers need about 30x the size of a text batch in memory, so limit batches by bytes as well as by row count.
TEXT_SETTINGS = TUNING | {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

ROW_KEY_TYPE = "struct<id: long, text: long>"


def apply_text_settings(df: DataFrame) -> DataFrame:
    """Apply `TEXT_SETTINGS` to the DataFrame's session without overriding user settings, and return `df`."""
    set_defaults(df.sparkSession, TEXT_SETTINGS)
    return df


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def _working_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def to_working_rows(docs: DataFrame) -> DataFrame:
    """Add a join `key` and give passthrough columns temporary names to avoid collisions until `restore_columns`.

    The key contains hashes of both the id and the text, so results joined on it cannot match a different text, even
    when ids are null or duplicated.
    """
    key = struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))
    return (
        apply_text_settings(docs)
        .toDF(*_working_column_names(docs))
        .withColumn("key", key)
    )


def restore_columns(
    working_df: DataFrame, docs: DataFrame, **results: Column
) -> DataFrame:
    """Restore the columns of `docs` after `to_working_rows` and add `results`, replacing columns of the same name."""
    columns = [
        results[name] if name in results else col(working_name)
        for name, working_name in zip(docs.columns, _working_column_names(docs))
        if name in results or name.lower() not in results
    ]
    retained_names = [
        name for name in docs.columns if name in results or name.lower() not in results
    ]
    new_names = [name for name in results if name not in retained_names]
    return working_df.select(*columns, *(results[name] for name in new_names)).toDF(
        *retained_names, *new_names
    )
