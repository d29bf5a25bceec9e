"""Column helpers that map values to labels: first-match rules, binning, lookups and ordered categories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    create_map,
    lit,
    nullifzero,
    try_element_at,
    when,
)

from ledgerloom.functions.numeric import ColumnOrName, as_column

UNKNOWN = "Unknown"


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or `default`. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    result = when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(default)


def bucketize(
    value: ColumnOrName, bin_edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the (lower, upper] bin containing the value, or null if it is outside all bins."""
    value = as_column(value)
    bins = zip(labels, bin_edges[:-1], bin_edges[1:], strict=True)
    return first_match(
        {label: (value > lower) & (value <= upper) for label, lower, upper in bins}
    )


def lookup(key: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up the key in a small literal map, falling back to `default`."""
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, as_column(key)), lit(default))


def null_outside_domain(value: ColumnOrName, domain: Sequence[str]) -> Column:
    """Replace values that have no exact match in `domain` with null."""
    value = as_column(value)
    return when(value.isin(*domain), value)


def domain_rank(value: ColumnOrName, domain: Sequence[str]) -> Column:
    """Return the value's 1-based position in `domain` for use as a sort key, or null if it is not found."""
    return nullifzero(array_position(lit(list(domain)), as_column(value))).cast("int")


def fill_unknown(col_name: str) -> Column:
    """Fill nulls with "Unknown", keeping the column name."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)
