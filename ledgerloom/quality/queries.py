"""Data quality reports and cleaning jobs over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from ledgerloom.facts.lines import net_lines, with_product, with_revenue
from ledgerloom.facts.rollups import LEDGER_SERIES, daily_revenue
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.operators import statistics
from ledgerloom.operators.rows import deduplicate_with_counts, literal_table
from ledgerloom.operators.series import find_missing_days
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.storage import materialize

LINE_MEASURES = ("quantity", "unit_price", "discount_amount", "line_revenue")


def describe_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics for the quantity and monetary columns of all order lines."""
    tables = Catalog.from_parquet(spark, data_dir)
    # Many lines are identical in the relevant columns, so run the repeated passes on distinct rows weighted by count.
    weighted_lines = with_revenue(
        deduplicate_with_counts(
            tables["order_items"].drop("order_id", "line_seq", "promo_id_2")
        )
    )
    measures = (*LINE_MEASURES, "line_cogs", "gross_profit")
    measures_df = materialize(
        cast_amounts_to_double(
            with_product(weighted_lines, tables).select(*measures, "n_copies")
        )
    )
    return statistics.describe(measures_df, measures, weight="n_copies")


def line_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix for the financial columns of all order lines."""
    tables = Catalog.from_parquet(spark, data_dir)
    # Only profit can be null. Marking the other columns non-nullable lets their pairs share aggregates.
    non_null_columns = (
        coalesce(name, lit(0)).alias(name) for name in (*LINE_MEASURES, "refund_amount")
    )
    measures_df = cast_amounts_to_double(
        with_product(net_lines(tables), tables).select(*non_null_columns, "net_profit")
    )
    return statistics.correlation_matrix(measures_df, measures_df.columns)


def dedupe_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines and count the occurrences of each. Assumes that resent lines are exact duplicates."""
    return deduplicate_with_counts(Catalog.from_parquet(spark, data_dir)["order_items"])


def ledger_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates missing from each store's ledger between its first and last date."""
    return find_missing_days(
        Catalog.from_parquet(spark, data_dir)["daily_ledger"], LEDGER_SERIES
    )
