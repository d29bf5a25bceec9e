"""Rule-based URL filtering, falling back to logistic regression on hashed character n-grams when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerloom.llm.workspace import materialize_for_application

# Keywords that indicate adult, gambling, pharmacy, advertising, fraud and piracy sites.
BLOCKED_KEYWORDS = tuple(
    "adult porn sex xxx escort casino poker bet bets betting slots pills viagra cialis "
    "ads adserver clickbait spam scam phishing malware warez torrent".split()
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    blocked: bool
    host: str
    path: str = "/"


def _parse_url(url_col: str) -> list[Column]:
    """Extract `host` (ASCII-lowercased) and `path`. Both are empty if the URL is null or has no `://`."""
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `blocked` of the longest rule matching `host` and `path`. Ties go to the first rule."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.blocked).alias("blocked"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, blocked: boolean>"))


def _char_ngrams(col_name: str, length: int) -> Column:
    """Extract a column's character n-grams, including start and end markers, each prefixed with the column name."""
    padded = concat(lit("^"), col(col_name), lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{col_name}:"), ngram))


def _with_features(urls: DataFrame, n_features: int) -> DataFrame:
    ngrams = concat(
        *(
            _char_ngrams(col_name, length)
            for col_name in ("host", "path")
            for length in _NGRAM_LENGTHS
        )
    )
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="grams", outputCol="hashed"
    )
    return Normalizer(inputCol="hashed", outputCol="features").transform(
        hashing_tf.transform(urls.withColumn("grams", ngrams))
    )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or just the fraction of blocked URLs if the training data had a single class."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.regression is None:
            return urls.withColumn("block_probability", lit(self.blocked_share))
        scored = self.regression.transform(
            _with_features(urls, self.regression.numFeatures)
        )
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_probability")
        )


def train_url_model(
    labeled_urls: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 1 << 16,
    reg_param: float = 1e-4,
) -> UrlModel:
    """Train the model on a DataFrame with a `url` column and a boolean `blocked` label.

    Uses at most `max_examples` distinct rows, sampled by hash, with balanced class weights. Rows with nulls are
    dropped, and a model trained on no rows allows every URL.
    """
    examples = (
        labeled_urls.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    examples = materialize_for_application(
        examples.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    blocked_share = examples.agg(avg("label")).first()[0] or 0.0
    if blocked_share in (0.0, 1.0):
        return UrlModel(None, blocked_share)
    weight = (
        when(col("label") == 1, 1 - blocked_share)
        .otherwise(blocked_share)
        .alias("weight")
    )
    features = _with_features(
        examples.select(*_parse_url("url"), "label", weight), n_features
    )
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, weightCol="weight"
    )
    return UrlModel(estimator.fit(features), blocked_share)


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Generate weak labels when no labeled data exists: a `url` is `blocked` if it contains a keyword as a whole word.

    A model trained on these labels also recognizes keywords that are concatenated with other words or misspelled.
    """
    words = split(lower(concat("host", "path")), "[^a-z]+")
    return pages.select("url", *_parse_url("url")).select(
        "url", arrays_overlap(words, lit(list(keywords))).alias("blocked")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matching `rule` (or null), `verdict` and `block_probability`.

    The verdict (allow or block) comes from the matching rule, falling back to the model. A URL that is null or has no
    `://` gets an empty host and path and is classified by the model. Produces one row per input row without a shuffle.
    Other columns are ignored.
    """
    scored = model.score(pages.select("page_id", *_parse_url("url"))).withColumn(
        "best", _longest_matching_rule(rules)
    )
    is_blocked = coalesce("best.blocked", col("block_probability") > threshold)
    verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("best.name").alias("rule"),
        verdict,
        "block_probability",
    )
