"""Queries that run the operators with production settings on a directory of `<table>.parquet` tables.

When an operator returns texts or token ids, its query summarises them as counts and digests, which are small enough to
store and compare between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from ledgerloom.llm import (
    bpe,
    jaccard,
    packing,
    sanitisation,
    secret_scan,
    substrings,
    url_filter,
    vector_search,
)
from ledgerloom.llm.corpus import text_or_empty
from ledgerloom.llm.identifiers import IDENTIFIER_KINDS
from ledgerloom.llm.quality import QualityReview
from ledgerloom.llm.tokenizer import BatchTokenizer, get_tokenizer_path
from ledgerloom.llm.url_filter import UrlRule

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(blocked=False, host="com"),
    UrlRule(blocked=True, host="example.com", path="/en/"),
    UrlRule(blocked=False, host="www.example.com", path="/en/"),
    UrlRule(blocked=True, host="net", path="/es/"),
    UrlRule(blocked=True, host="net", path="/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def build_piece_report(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each packed piece's position in its document and sequence, with a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and list the pieces."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return build_piece_report(
        packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's personal identifiers (PII), and the terms that would still reveal them after masking."""
    sanitised = sanitisation.sanitise(
        read_table(spark, data_dir, "documents"), sanitisation.WHOLE_CORPUS_POLICY
    )
    return _build_span_report(sanitised, IDENTIFIER_KINDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its probability of being good, estimated from the quality rules' votes."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores = QualityReview(read_table(spark, data_dir, "documents")).scores()
    return scores.select("doc_id", *count_columns, "base_failed", "kept", "probability")


def nearest_vectors(
    spark: SparkSession, data_dir: str, relaxation: float = 2.0
) -> DataFrame:
    """Find the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return vector_search.search_index(
        vector_search.build_index(vectors), queries, k=5, relaxation=relaxation
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on keyword-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_keywords(pages))
    return url_filter.classify_urls(pages, URL_RULES, model)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to byte-level BPE ids, decode them, and return digests of the ids and decoded text."""
    tokenizer = BatchTokenizer(spark, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode_token_ids("ids", tokenizer), 256).alias("decoded_sha256"),
        "n_shared_chunks",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document using known patterns and randomness checks."""
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        list(secret_scan.PATTERNS),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word spans that occur more than once, and return a digest of each document's remaining words."""
    normalised_text = trim(
        regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
