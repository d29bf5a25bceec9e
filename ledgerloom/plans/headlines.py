"""Helpers that reduce a report to a single-row headline finding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, min_by, struct

from ledgerloom.functions.numeric import ColumnOrName, as_column, as_double


def top_row_headline(
    df: DataFrame, subject: ColumnOrName, value: ColumnOrName, *order_by: ColumnOrName
) -> DataFrame:
    """Return exactly one row: the `subject` and `value` of the first row by `order_by`, or nulls if none has a value.

    The default ordering is value descending, then subject ascending.
    """
    subject = as_column(subject)
    value = as_double(value)
    finding = struct(subject.alias("subject"), value.alias("value"))
    top_row = min_by(finding, struct(*(order_by or (-value, subject))))
    return df.filter(value.isNotNull()).agg(top_row.alias("winner")).select("winner.*")


def aggregate_headline(df: DataFrame, aggregate: Column) -> DataFrame:
    """Return exactly one row with the aggregate as `value` and a null `subject`."""
    return df.agg(
        lit(None).cast("string").alias("subject"), as_double(aggregate).alias("value")
    )
