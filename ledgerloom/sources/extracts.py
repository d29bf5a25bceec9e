"""Conform ledger extracts from source systems with different column names, column order and date formats."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.errors import DataCheckError
from ledgerloom.functions.calendar import parse_day
from ledgerloom.operators.rows import union_all
from ledgerloom.session import map_concurrently
from ledgerloom.sources import csv_files
from ledgerloom.sources.csv_files import REJECTED_RECORD
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import BIGINT, MONEY

log = logging.getLogger(__name__)

# Accepted header aliases for each amount, in order of preference. Matching is case-insensitive.
REVENUE_HEADERS = ("revenue", "net_revenue")
COST_HEADERS = ("cogs",)
PROFIT_HEADERS = ("profit", "gross_profit")


def _find_header(headers: Sequence[str], aliases: Sequence[str]) -> str | None:
    return next(
        (header for alias in aliases for header in headers if header.lower() == alias),
        None,
    )


def _quoted_column(header: str) -> Column:
    return col("`" + header.replace("`", "``") + "`")


def conform_extract(extract: DataFrame) -> DataFrame:
    """Conform an extract to the ledger schema, adding `profit` and the name of the source revenue column.

    The date comes from the first column whose name contains "date", truncated to the day. If cost or profit is missing,
    it is derived as revenue minus the other; both are null if the extract has neither.
    """
    headers = extract.columns
    required_headers = {
        "store_id": _find_header(headers, ("store_id",)),
        "date": next((header for header in headers if "date" in header.lower()), None),
        "revenue": _find_header(headers, REVENUE_HEADERS),
    }
    if missing := [name for name, header in required_headers.items() if header is None]:
        raise DataCheckError(
            f"the extract has no {' or '.join(missing)} column among {headers}"
        )

    revenue, cost, profit = (
        _quoted_column(header).cast(MONEY) if header else None
        for header in (
            required_headers["revenue"],
            _find_header(headers, COST_HEADERS),
            _find_header(headers, PROFIT_HEADERS),
        )
    )
    if cost is None:
        cost = lit(None).cast(MONEY) if profit is None else revenue - profit
    if profit is None:
        profit = revenue - cost
    return extract.select(
        _quoted_column(required_headers["store_id"]).cast("long").alias("store_id"),
        parse_day(_quoted_column(required_headers["date"])).alias("ledger_date"),
        revenue.alias("revenue"),
        cost.cast(MONEY).alias("cogs"),
        profit.cast(MONEY).alias("profit"),
        lit(required_headers["revenue"]).alias("revenue_header"),
    )


def read_ledger_extracts(
    spark: SparkSession, paths: Sequence[str], output: OutputFolder | None = None
) -> DataFrame:
    """Union CSV extracts into one ledger. Each path is a file, or a folder of files with the same header.

    Records with an unparseable store ID or amount are excluded with a warning and written to `rejected_records`.
    """
    column_types = {"store_id": BIGINT} | dict.fromkeys(
        REVENUE_HEADERS + COST_HEADERS + PROFIT_HEADERS, MONEY
    )
    extracts = map_concurrently(
        spark, lambda path: csv_files.read_by_header(spark, path, column_types), paths
    )
    rejection_dfs = (
        records.select(lit(path).alias("path"), REJECTED_RECORD)
        for path, records in zip(paths, extracts)
    )
    output = output or OutputFolder(spark)
    if n_rejected := output.write(
        "rejected_records", union_all(rejection_dfs).dropna()
    ).count():
        log.warning(
            "%d records of the ledger extracts were rejected; see %s",
            n_rejected,
            output.path,
        )
    return union_all(
        conform_extract(csv_files.filter_accepted(records)) for records in extracts
    )
