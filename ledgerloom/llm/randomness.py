"""Statistical tests that distinguish random strings from ordinary text, using only built-in Spark SQL functions.

Each test produces a score that is approximately standard normal for a uniformly random string and grows with the
square root of the length for a structured one. Passing the tests is weak evidence for a short string, so the
hypotheses are reversed: the null hypothesis is that a string is non-random, with scores at least
`effect * sqrt(length)` from zero. A small p-value then indicates randomness, so the false discovery rate applies to
the strings flagged as random.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    hypot,
    length,
    lit,
    log10,
    log2,
    position,
    replace,
    signum,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits
_DIGIT_AND_LETTER = r"(?=.*[0-9])(?=.*[A-Za-z])"

# Regex and alphabet per encoding, smallest first. Single-case letters or digits alone do not imply a small alphabet.
ENCODINGS = {
    "hex": (_DIGIT_AND_LETTER + "[0-9a-f]+", string.digits + "abcdef"),
    "upper_hex": (_DIGIT_AND_LETTER + "[0-9A-F]+", string.digits + "ABCDEF"),
    "base32": (_DIGIT_AND_LETTER + "[A-Z2-7]+", string.ascii_uppercase + "234567"),
    "base36": (_DIGIT_AND_LETTER + "[0-9a-z]+", string.digits + string.ascii_lowercase),
    "upper_base36": (
        _DIGIT_AND_LETTER + "[0-9A-Z]+",
        string.digits + string.ascii_uppercase,
    ),
    "base62": ("[A-Za-z0-9]+", _BASE62),
    "base64": ("[A-Za-z0-9+/]+", _BASE62 + "+/"),
    "base64url": ("[A-Za-z0-9_-]+", _BASE62 + "-_"),
    "mixed": ("[A-Za-z0-9+/_-]+", _BASE62 + "+/-_"),
}

# Correlation between the runs and serial scores of a random string, used to avoid double counting.
_RUNS_TO_SERIAL = -0.75

# P-values are rounded up to this logarithmic grid so they can be ranked with a small histogram instead of a sort.
_STEPS_PER_DECADE = 50
_DECADES = 20


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7 (Abramowitz and Stegun, formula 26.2.17)."""
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(coefficients),
        lit(0.0),
    )
    tail = series * exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return when(z < 0, tail).otherwise(1 - tail)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def run_randomness_tests(tokens_df: DataFrame, effect: float = 0.75) -> DataFrame:
    """Test each `token` for randomness. Tokens must have at least two characters and match one of the `ENCODINGS`.

    Adds the inferred `encoding`; the scores `uniformity` (chi-squared over the alphabet), `runs` (above and below the
    alphabet midpoint) and `serial` (lag-1 correlation); and the `p_value` under the null hypothesis of non-randomness.
    """
    token = col("token")
    n = length("token").cast("double")
    encoding_cases = (
        when(token.rlike(f"^{pattern}$"), name)
        for name, (pattern, _) in ENCODINGS.items()
    )
    alphabets = create_map(
        *(
            lit(text)
            for name, (_, alphabet) in ENCODINGS.items()
            for text in (name, alphabet)
        )
    )
    inferred_df = tokens_df.withColumn(
        "encoding", coalesce(*encoding_cases)
    ).withColumn("_alphabet", alphabets[col("encoding")])

    alphabet = col("_alphabet")
    k = length("_alphabet").cast("double")
    centred_values = transform(
        split(token, ""), lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )
    encoded_df = inferred_df.withColumn("_values", centred_values)

    def sum_adjacent_pairs(pair_fn) -> Column:
        n_pairs = length("token") - 1
        return _array_sum(
            zip_with(
                F.slice("_values", 1, n_pairs), F.slice("_values", 2, n_pairs), pair_fn
            )
        )

    squared_counts = transform(
        split(alphabet, ""), lambda symbol: F.pow(n - length(replace(token, symbol)), 2)
    )
    chi_squared = k / n * _array_sum(squared_counts) - n
    scored_df = encoded_df.withColumns(
        {
            "uniformity": (chi_squared - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n),
            "runs": sum_adjacent_pairs(lambda left, right: -signum(left * right))
            / sqrt(n - 1),
            "serial": sum_adjacent_pairs(lambda left, right: left * right)
            * 12
            / (k * k - 1)
            / sqrt(n - 1),
        }
    )
    decorrelated_serial = (col("serial") - _RUNS_TO_SERIAL * col("runs")) / math.sqrt(
        1 - _RUNS_TO_SERIAL**2
    )
    margin = hypot(hypot("uniformity", "runs"), decorrelated_serial) - effect * sqrt(n)
    result_df = scored_df.withColumn("_margin", margin).withColumn(
        "p_value", _normal_cdf(col("_margin"))
    )
    return result_df.drop("_alphabet", "_values", "_margin")


def apply_benjamini_hochberg(
    tested_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the rows that are significant under Benjamini-Hochberg, given their `p_value`, `encoding` and `length`.

    The procedure runs separately per encoding and power-of-two length bucket, so that the many short ordinary words
    do not tighten the threshold for long keys. The cutoffs are small enough to broadcast: at most 31 rows per encoding.
    """
    group_cols = ["encoding", "_length_band"]
    step = floor(-_STEPS_PER_DECADE * log10(greatest("p_value", lit(10.0**-_DECADES))))
    binned_df = tested_df.withColumns(
        {"_length_band": floor(log2("length")), "_step": step}
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(
        group_window.orderBy(desc("_step"))
    ) / F.sum("count").over(group_window)
    is_significant = (
        F.pow(10.0, -col("_step") / _STEPS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction
    )
    histogram_df = (
        binned_df.groupBy(*group_cols, "_step")
        .count()
        .withColumn("passes", is_significant)
    )
    cutoffs_df = (
        histogram_df.filter("passes")
        .groupBy(*group_cols)
        .agg(F.min("_step").alias("_cutoff"))
    )
    return (
        binned_df.join(broadcast(cutoffs_df), group_cols)
        .filter("_step >= _cutoff")
        .select(*tested_df.columns)
    )
