"""Mask personal data and the ordinary terms that could be used to re-identify it.

Masking an identifier is not enough if a nearby term rarely occurs without it. Following Sanchez and Batet (2016),
the corpus models the attacker's knowledge: a term discloses the fraction PMI(entity, term) / IC(entity) of the
information in a protected entity. The score is 0 for a term that occurs independently of the entity and 1 for a term
that never occurs without it. A term is a lowercased run of letters, digits and underscores outside any entity
mention. All counts of terms, entities and their pairs are document frequencies.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_128_hexdigest

from ledgerloom.llm.corpus import (
    ROW_KEY_TYPE,
    restore_columns,
    text_or_empty,
    to_working_rows,
)
from ledgerloom.llm.identifiers import Span, find_identifiers
from ledgerloom.llm.sparse_join import sparse_left_join
from ledgerloom.llm.workspace import Workspace, materialize_for_application, workspace

_TERM_PATTERN = re.compile(r"\w+")
_BITMAP_BITS = 2**26
_RESULT_FIELDS = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration of protected entities and term disclosure thresholds.

    - `protected`: names or phrases to protect in addition to identifiers, matched case-insensitively as whole words.
    - `generalise_at`, `remove_at`: the disclosure scores at or above which a term is generalised or removed.
    - `broader`: maps a term to a broader one, followed until a safe term is found. Falls back to a class placeholder.
    - `everywhere`: whether to also sanitise risky terms in documents that mention no protected entity.
    """

    protected: Sequence[str] = ()
    generalise_at: float = 0.9
    remove_at: float = 0.99
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    @cached_property
    def _phrases(self) -> re.Pattern:
        longest_first = sorted(map(re.escape, self.protected), key=len, reverse=True)
        return re.compile(rf"(?<!\w)(?:{'|'.join(longest_first)})(?!\w)", re.IGNORECASE)

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of protected entities in the text, ordered by start and then by kind."""
        phrases = (
            [Span("protected", *match.span()) for match in self._phrases.finditer(text)]
            if self.protected
            else []
        )
        return sorted(find_identifiers(text) + phrases, key=lambda span: span.start)


DEFAULT_POLICY = SanitisationPolicy()
WHOLE_CORPUS_POLICY = SanitisationPolicy(everywhere=True)


def _iter_terms_outside_mentions(
    text: str, mentions: Sequence[Span]
) -> Iterator[re.Match]:
    position = 0
    for mention in mentions:
        yield from _TERM_PATTERN.finditer(text, position, mention.start)
        position = max(position, mention.end)
    yield from _TERM_PATTERN.finditer(text, position)


def _extract_distinct_terms(text: str, mentions: Sequence[Span]) -> set[str]:
    terms = (
        (match[0] for match in _iter_terms_outside_mentions(text, mentions))
        if mentions
        else _TERM_PATTERN.findall(text)
    )
    return set(map(str.lower, terms))


def _hash_entity(text: str, mention: Span) -> str:
    """Hash the normalised entity so that its raw value is never written to a table."""
    kind, start, end = mention
    value = (
        re.sub(r"\D", "", text[start:end])
        if kind in ("card", "phone")
        else text[start:end].lower()
    )
    return xxh3_128_hexdigest(f"{kind}:{value}".encode())


def _extract_entities_and_terms(
    texts_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the `key` and the distinct `entities` and `terms` of each document that mentions a protected entity.

    The `document` ID is unique even across duplicate rows, but is only stable once the result is materialised.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, entities, terms = [], [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                if mentions := policy.mentions(text):
                    row_indices.append(row_index)
                    entities.append(
                        {_hash_entity(text, mention) for mention in mentions}
                    )
                    terms.append(_extract_distinct_terms(text, mentions))
            if row_indices:
                list_arrays = (
                    pa.array(sets, pa.list_(pa.string())) for sets in (entities, terms)
                )
                yield pa.record_batch(
                    [batch["key"].take(row_indices), *list_arrays],
                    ["key", "entities", "terms"],
                )

    extracted_df = texts_df.mapInArrow(
        extract_batches,
        f"key {ROW_KEY_TYPE}, entities array<string>, terms array<string>",
    )
    return extracted_df.withColumn("document", monotonically_increasing_id())


def _count_terms(texts_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"].to_pylist():
                counts.update(_extract_distinct_terms(text, policy.mentions(text)))
            if counts:
                yield pa.record_batch(
                    {"term": list(counts), "n": list(counts.values())}
                )

    return (
        texts_df.select("text")
        .mapInArrow(count_per_batch, "term string, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"))
    )


def _count_entities(mentions_df: DataFrame) -> DataFrame:
    """Count documents per `entity` as `n_entity`, keeping one entity for each distinct set of documents.

    Document sets are compared by a 128-bit fingerprint. Entities with the same set give every term the same score, so
    after deduplication a long list of addresses produces no more pairs than a single address.
    """
    fingerprint = array(
        *(bit_xor(xxhash64(lit(salt), "document")) for salt in range(2))
    )
    counts_df = mentions_df.groupBy("entity").agg(
        count("*").alias("n_entity"), fingerprint.alias("documents")
    )
    return (
        counts_df.groupBy("documents", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )


def _score_disclosures(
    texts_df: DataFrame,
    entity_terms_df: DataFrame,
    policy: SanitisationPolicy,
    ws: Workspace,
    threshold: float | None = None,
) -> DataFrame:
    """Return the maximum `disclosure` per `term`, keeping only scores at or above `threshold` if one is given."""
    information_content = log(float(texts_df.count()) / col("n_entity"))

    def compute_disclosure(n_both: Column) -> Column:
        return try_divide(
            log(n_both / col("n_term")) + information_content, information_content
        )

    def meets_threshold(score: Column) -> Column:
        return lit(True) if threshold is None else score >= threshold

    mentions_df = entity_terms_df.select(
        "document", explode("entities").alias("entity")
    )
    entities_df = ws.store(
        mentions_df.join(ws.store(_count_entities(mentions_df)), "entity")
    )
    terms_df = entity_terms_df.select("document", explode("terms").alias("term"))
    terms_df = terms_df.join(ws.store(_count_terms(texts_df, policy)), "term")

    # The smaller document frequency bounds the co-occurrence count, so prune pairs that cannot reach the threshold.
    pairs_df = terms_df.join(entities_df, "document").where(
        meets_threshold(compute_disclosure(least("n_entity", "n_term")))
    )
    pairs_df = pairs_df.groupBy("entity", "n_entity", "term", "n_term").agg(
        count("*").alias("n_both")
    )
    max_disclosure_df = pairs_df.groupBy("term").agg(
        F.max(compute_disclosure(col("n_both"))).alias("disclosure")
    )
    return max_disclosure_df.where(meets_threshold(col("disclosure")))


def compute_term_disclosures(
    docs_df: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each `term` that co-occurs with a protected entity, with its maximum `disclosure` across entities.

    Useful for choosing thresholds. An entity mentioned in every document carries no information and scores null.
    """
    texts_df = to_working_rows(docs_df).select("key", text_or_empty().alias("text"))
    with workspace(docs_df.sparkSession) as ws:
        return materialize_for_application(
            _score_disclosures(
                texts_df,
                ws.store(_extract_entities_and_terms(texts_df, policy)),
                policy,
                ws,
            )
        )


def _find_candidate_terms(texts_df: DataFrame, risky_terms_df: DataFrame) -> DataFrame:
    """Return a (`key`, `term`) row for each risky term in each document, with a few false positives.

    Terms are prefiltered with an 8 MB bitmap to avoid shuffling every word in the corpus.
    """
    position = F.crc32(col("term").cast("binary")) % _BITMAP_BITS
    bits_df = risky_terms_df.select(
        shiftright(position, 6).alias("word"), (position % 64).cast("int").alias("bit")
    )
    bitmap_words = (
        bits_df.groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def filter_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, candidates = [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                terms = _extract_distinct_terms(text, ())
                positions = (
                    np.fromiter(
                        map(crc32, map(str.encode, terms)), np.int64, len(terms)
                    )
                    % _BITMAP_BITS
                )
                for term in compress(
                    terms, (bitmap[positions >> 6] >> (positions & 63) & 1).tolist()
                ):
                    row_indices.append(row_index)
                    candidates.append(term)
            if row_indices:
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), "term": candidates}
                )

    return texts_df.mapInArrow(filter_terms, f"key {ROW_KEY_TYPE}, term string")


def _find_safe_generalisations(
    taxonomy: Mapping[str, str], risky_terms_df: DataFrame
) -> dict[str, str]:
    """Map each term in the taxonomy to its nearest broader term that is not itself risky, if there is one."""
    risky_broader_df = risky_terms_df.where(
        col("term").isin([term.lower() for term in taxonomy.values()])
    )
    risky_terms = (
        {row.term for row in risky_broader_df.collect()} if taxonomy else set()
    )
    generalisations = {}
    for term, candidate in taxonomy.items():
        for _ in taxonomy:
            if candidate is None or candidate.lower() not in risky_terms:
                break
            candidate = taxonomy.get(candidate.lower())
        if candidate is not None and candidate.lower() not in risky_terms:
            generalisations[term] = candidate
    return generalisations


def _get_replacement(
    span: Span, content: str, generalisations: Mapping[str, str]
) -> str:
    if span.kind == "removed":
        return ""
    if span.kind == "generalised":
        placeholder = (
            "[NUMBER]"
            if content.isdigit()
            else "[NAME]" if content[0].isupper() else "[TERM]"
        )
        return generalisations.get(content.lower(), placeholder)
    return f"[{span.kind.upper()}]"


def _sanitise_text(
    text: str,
    risks: Mapping[str, float],
    policy: SanitisationPolicy,
    generalisations: Mapping[str, str],
) -> tuple:
    """Sanitise one document and return its `_RESULT_FIELDS`. The text is None if unchanged."""
    mentions = policy.mentions(text)
    risky_spans = [
        Span(
            "removed" if risks[match[0].lower()] >= policy.remove_at else "generalised",
            *match.span(),
        )
        for match in (_iter_terms_outside_mentions(text, mentions) if risks else ())
        if match[0].lower() in risks
    ]
    spans = sorted(mentions + risky_spans, key=lambda span: span.start)
    parts = []
    position = 0
    for span in spans:
        if span.start >= position:
            parts += (
                text[position : span.start],
                _get_replacement(span, text[span.start : span.end], generalisations),
            )
        position = max(position, span.end)
    return "".join([*parts, text[position:]]) if spans else None, spans


def sanitise(
    docs_df: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Mask protected entities in each `text`, and generalise or remove terms that reach the disclosure thresholds.

    Adds `spans`: the `kind`, `start` and `end` of each change, in code points of the original text, ordered by start.
    The kinds are email, ip, card, phone, protected, generalised and removed. Overlapping spans share a single mask.

    Null text stays null and has no spans. Each input row counts as a document and produces one output row, even if its
    ID is null or duplicated. Other columns are preserved unless their names collide with an output column.
    """
    rows_df = to_working_rows(docs_df)
    texts_df = rows_df.select("key", text_or_empty().alias("text"))
    with workspace(docs_df.sparkSession) as ws:
        threshold = min(policy.generalise_at, policy.remove_at)
        entity_terms_df = ws.store(_extract_entities_and_terms(texts_df, policy))
        risky_terms_df = ws.store(
            _score_disclosures(texts_df, entity_terms_df, policy, ws, threshold)
        )
        generalisations = _find_safe_generalisations(policy.broader, risky_terms_df)
        risks = map_from_entries(collect_set(struct("term", "disclosure"))).alias(
            "risks"
        )
        candidates_df = entity_terms_df.select("key", explode("terms").alias("term"))
        if policy.everywhere:
            candidates_df = candidates_df.union(
                _find_candidate_terms(texts_df, risky_terms_df)
            )
        doc_risks_df = materialize_for_application(
            candidates_df.join(risky_terms_df, "term").groupBy("key").agg(risks)
        )

    result_type = to_arrow_type(StructType.fromDDL(_RESULT_FIELDS))

    @arrow_udf(_RESULT_FIELDS)
    def sanitise_batch(batch: pa.Array, risk_maps: pa.Array) -> pa.Array:
        documents = zip(batch.to_pylist(), risk_maps.to_pylist())
        results = [
            _sanitise_text(text, dict(risk_entries or ()), policy, generalisations)
            for text, risk_entries in documents
        ]
        return pa.array(results, result_type)

    result_df = sparse_left_join(rows_df, doc_risks_df, "key").withColumn(
        "result", sanitise_batch.asNondeterministic()(text_or_empty(), "risks")
    )
    return restore_columns(
        result_df,
        docs_df,
        text=coalesce("result.text", "text"),
        spans=col("result.spans"),
    )
