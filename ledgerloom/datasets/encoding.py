"""Imputation, encoding and scaling. Transforms are fitted on rows matching `fit_on` and applied to all rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, overlay, repeat, when

from ledgerloom.functions.money import mean_amount
from ledgerloom.functions.numeric import ColumnOrName, as_double, double_literal
from ledgerloom.operators.joins import join_aggregated_by_label
from ledgerloom.operators.ordering import with_position
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.operators.rows import literal_table
from ledgerloom.operators.statistics import QUARTILES


def cast_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast feature columns to double for model input, mapping booleans to 0 or 1 and nulls to 0."""
    return df.withColumns(
        {name: expr(f"coalesce(double(`{name}`), 0)") for name in features}
    )


def _filter_fit_rows(df: DataFrame, fit_on: Column | None) -> DataFrame:
    return df if fit_on is None else df.filter(fit_on)


def fill_with_mean(
    df: DataFrame, columns: Sequence[str], fit_on: Column | None = None
) -> DataFrame:
    """Impute nulls with each column's mean. Eagerly scans `df` to compute the means."""
    means = _filter_fit_rows(df, fit_on).agg(*map(avg, columns)).first()
    return df.withColumns(
        {
            name: coalesce(name, double_literal(mean))
            for name, mean in zip(columns, means)
        }
    )


def fill_with_median(
    df: DataFrame, columns: Sequence[str], fit_on: Column | None = None
) -> DataFrame:
    """Impute nulls with each column's exact median. Eagerly scans `df` to compute the medians."""
    medians = exact_quantiles(_filter_fit_rows(df, fit_on), columns, [0.5])
    return df.withColumns(
        {
            name: coalesce(name, double_literal(median))
            for name, (median,) in medians.items()
        }
    )


def target_encode(
    df: DataFrame,
    input_col: str,
    target_col: str,
    output_col: str,
    fit_on: Column | None = None,
    default: float | None = None,
) -> DataFrame:
    """Encode `input_col` as the unsmoothed mean of `target_col`, using `default` for null or unseen values."""
    encoded_df = join_aggregated_by_label(
        df,
        _filter_fit_rows(df, fit_on),
        input_col,
        mean_amount(target_col).alias(output_col),
    )
    return encoded_df.withColumn(
        output_col, coalesce(output_col, double_literal(default))
    )


def one_hot(input_col: str, levels: Sequence[str]) -> list[Column]:
    """Return one indicator column per level, dropping the first. All are false for null or unknown values."""
    return [col(input_col).eqNullSafe(level) for level in levels[1:]]


def one_hot_encode_as_string(
    df: DataFrame, input_col: str, output_col: str, fit_on: Column | None = None
) -> DataFrame:
    """Add the `one_hot` encoding of the observed levels, sorted by code point, as a single bit string.

    This keeps the schema fixed when levels depend on the data. Levels are indexed in a table to allow any cardinality.
    """
    levels = with_position(
        _filter_fit_rows(df, fit_on).select(input_col).dropna().distinct(),
        [input_col],
        "_level",
    )
    zeros = repeat(lit("0"), max(levels.count() - 1, 0))
    bit_position = (col("_level") - 1).cast("int")
    indexed_df = join_aggregated_by_label(
        df, levels, input_col, F.max("_level").alias("_level")
    )
    bit_string = when(
        bit_position > 0, overlay(zeros, lit("1"), bit_position)
    ).otherwise(zeros)
    return indexed_df.select(*df.columns, bit_string.alias(output_col))


def _safe_iqr(
    lower_quartile: float | None, upper_quartile: float | None
) -> float | None:
    """Return the interquartile range, or 1 if it is zero."""
    return None if lower_quartile is None else (upper_quartile - lower_quartile) or 1.0


@dataclass(frozen=True)
class RobustScaler:
    """Scale features using the exact median and interquartile range to limit the influence of outliers.

    MLlib's `RobustScaler` approximates both statistics. If there are no rows to fit on, scaled values are null.
    """

    medians: dict[str, float | None]
    ranges: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], fit_on: Column | None = None
    ) -> "RobustScaler":
        quartiles = exact_quantiles(_filter_fit_rows(df, fit_on), columns, QUARTILES)
        return cls(
            medians={name: median for name, (_, median, _) in quartiles.items()},
            ranges={
                name: _safe_iqr(lower, upper)
                for name, (lower, _, upper) in quartiles.items()
            },
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "RobustScaler":
        rows = table.collect()
        return cls(
            {row.column_name: row.median for row in rows},
            {row.column_name: row.range for row in rows},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted parameters as one row per scaled column, to be reloaded with `from_table`."""
        rows = [
            (name, median, self.ranges[name]) for name, median in self.medians.items()
        ]
        return literal_table(
            spark, rows, "column_name string, median double, range double"
        )

    def scale(self, name: str) -> Column:
        return (as_double(name) - double_literal(self.medians[name])) / double_literal(
            self.ranges[name]
        )

    def restore(self, name: str, scaled: ColumnOrName) -> Column:
        """Invert `scale`, returning values in their original units."""
        return as_double(scaled) * double_literal(self.ranges[name]) + double_literal(
            self.medians[name]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scale(name) for name in self.medians})
