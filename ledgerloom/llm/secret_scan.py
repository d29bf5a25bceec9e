"""Detect credentials in documents with known patterns and randomness tests, using only built-in Spark SQL functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)

from ledgerloom.llm.corpus import text_or_empty, to_working_rows
from ledgerloom.llm.randomness import apply_benjamini_hochberg, run_randomness_tests
from ledgerloom.llm.workspace import materialize_for_application

# Match assignments to credential-like names, access key IDs and long hexadecimal strings.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_MIN_ASSIGNED_LENGTH = 6


def _find_pattern_matches(texts_df: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return the `key`, `kind`, `start`, `end` and `token` of each pattern's leftmost non-overlapping matches.

    Spark returns the matches and the gaps between them but no offsets, so offsets are running sums of their lengths.
    """

    def zip_with_gaps(kind: str) -> Column:
        def build_match_struct(token: Column, gap: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), token.alias("token"), length(gap).alias("gap")
            )

        gaps = F.slice(split("text", patterns[kind]), 1, size(kind))
        return when(size(kind) > 0, zip_with(kind, gaps, build_match_struct))

    extracted_df = texts_df.withColumns(
        {kind: regexp_extract_all("text", lit(patterns[kind]), 0) for kind in patterns}
    )
    all_matches = flatten(array_compact(array(*map(zip_with_gaps, patterns))))
    matches_df = extracted_df.select(
        "key", posexplode(all_matches).alias("place", "match")
    ).select("key", "place", "match.*")
    running_window = Window.partitionBy("key", "kind").orderBy("place")
    offsets_df = matches_df.distinct().withColumn(
        "end", F.sum(col("gap") + length("token")).over(running_window)
    )
    return offsets_df.select(
        "key", "kind", (col("end") - length("token")).alias("start"), "end", "token"
    )


def find_secrets(
    docs_df: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
    effect: float = 0.75,
) -> DataFrame:
    """Return each document's `doc_id` and secret `spans`, with `kind`, `start` and exclusive `end` in code points.

    The kinds are the keys of `PATTERNS`, plus `random` for tokens of at least `min_length` characters that pass the
    randomness tests at the given corpus-wide false discovery rate. Random spans also have an `encoding` and `p_value`.
    Spans are ordered by start and then by kind, and different kinds may overlap. No secret is written to any table.

    Null or empty text has no spans. Each input row produces one output row, even if its ID is null or duplicated;
    duplicate rows are tested once. Other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("the tests need at least two characters")
    rows_df = to_working_rows(docs_df)
    patterns = PATTERNS | {"random": f"[A-Za-z0-9+/_-]{{{min_length},}}"}
    matches_df = _find_pattern_matches(
        rows_df.select("key", text_or_empty().alias("text")), patterns
    )
    kind = col("kind")
    is_candidate = col("kind") == "random"
    has_min_value_length = (
        length(regexp_extract("token", PATTERNS["assign"], 2)) >= _MIN_ASSIGNED_LENGTH
    )
    valid_df = matches_df.filter((kind != "assign") | has_min_value_length).withColumn(
        "token", when(is_candidate, col("token"))
    )
    tested_df = materialize_for_application(
        run_randomness_tests(valid_df, effect)
        .withColumn("length", length("token"))
        .drop("token")
    )
    secrets_df = tested_df.filter(~is_candidate).unionByName(
        apply_benjamini_hochberg(tested_df.filter(is_candidate), false_discovery_rate)
    )

    span = struct("kind", "start", "end", "encoding", "p_value").alias("span")
    sorted_spans = array_sort(
        collect_list(struct("start", array_position(lit(list(patterns)), kind), span))
    )
    doc_spans_df = secrets_df.groupBy("key").agg(sorted_spans["span"].alias("spans"))
    spans = coalesce("spans", array().cast(doc_spans_df.schema["spans"].dataType))
    return (
        rows_df.select("key", "doc_id")
        .join(doc_spans_df, "key", "left")
        .select("doc_id", spans.alias("spans"))
    )
