"""Monetary metric definitions, and ratios of amounts that avoid the loss of scale in decimal division.

list_revenue = quantity * unit_price
line_revenue = list_revenue - discount
line_cogs    = quantity * product unit cost; null if the cost is unknown
gross_profit = line_revenue - line_cogs
net_revenue  = line_revenue - refund, floored at 0
net_profit   = gross_profit - refund
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import DecimalType

from ledgerloom.functions.numeric import ColumnOrName, as_column, as_double, ratio
from ledgerloom.sources.schemas import MONEY

_MONEY_SCALE_FACTOR = 10**MONEY.scale


def list_revenue() -> Column:
    return col("quantity") * col("unit_price")


def line_revenue() -> Column:
    return list_revenue() - zeroifnull("discount_amount")


def line_cogs() -> Column:
    return col("quantity") * col("cogs")


def amount_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts and return the nearest double, or null if the denominator is zero.

    Both amounts are first scaled to integers, which doubles represent exactly, so equal ratios compare as equal.
    """
    return ratio(
        as_column(numerator) * _MONEY_SCALE_FACTOR,
        as_column(denominator) * _MONEY_SCALE_FACTOR,
    )


def mean_amount(amount: ColumnOrName) -> Column:
    """Compute the mean of the non-null amounts as a double. The result is independent of row order."""
    return amount_ratio(F.sum(amount), count(amount))


def margin(revenue: ColumnOrName, cost: ColumnOrName) -> Column:
    """Return (revenue - cost) / revenue, or null if the cost is unknown or revenue is zero."""
    return amount_ratio(as_column(revenue) - as_column(cost), revenue)


def margin_pct(revenue: ColumnOrName, cost: ColumnOrName) -> Column:
    return amount_ratio((as_column(revenue) - as_column(cost)) * 100, revenue)


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double."""
    return df.withColumns(
        {
            f.name: as_double(f.name)
            for f in df.schema
            if isinstance(f.dataType, DecimalType)
        }
    )
