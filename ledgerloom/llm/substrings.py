"""Remove long word sequences that occur more than once in a corpus, using seed-and-extend matching.

1. Winnowing selects the n-gram with the smallest hash in each window of `min_words` words as its anchor. The choice
   depends only on the window, so identical windows have the same anchor at the same offset. Only anchors are shuffled.
2. Each occurrence of a repeated anchor becomes a seed: the anchor plus its surrounding words.
3. Seeds are grouped by anchor. Each is compared with a single pivot rather than pairwise, and the match is extended
   word by word in both directions. Matches of at least `min_words` words are duplicates in both documents.
4. A window that differs from the pivot may still match another seed, and a frequent anchor is salted across many
   tasks, each with its own pivot. These few windows are resolved by counting their fingerprints.
5. Each document's matches are merged into maximal spans and removed.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import lengths_to_offsets, find_run_boundaries
from ledgerloom.llm.corpus import (
    ROW_KEY_TYPE,
    restore_columns,
    text_bytes,
    to_working_rows,
)
from ledgerloom.llm.sparse_join import sparse_left_join, join_matching
from ledgerloom.llm.words import position_weights, hash_ngrams, hash_words
from ledgerloom.llm.workspace import Workspace, materialize_for_application, workspace

_WORD = re.compile(rb"\S+")
_SEED_FIELDS = "anchor long, n_uses long, lead long, starts array<long>, words binary"
_MATCH_COLUMNS = (
    f"key {ROW_KEY_TYPE}, start long, end long, anchor long, fingerprint long"
)
_RESULT_FIELDS = "text binary, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _SeedMatcher:
    """Finds anchors and seeds in one text, and extends batches of seeds."""

    min_words: int
    anchor_words: int

    @property
    def margin(self) -> int:
        """Maximum number of words in a window on either side of its anchor."""
        return self.min_words - self.anchor_words

    @cached_property
    def _weights(self) -> np.ndarray:
        return position_weights(self.min_words)

    def winnow(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hashes, their word positions, and the boundaries of the window runs that selected each."""
        if len(words) < self.min_words:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
        hashes = hash_ngrams(hash_words(words), self._weights[: self.anchor_words])
        positions = sliding_window_view(hashes, self.margin + 1).argmin(axis=1)
        positions += np.arange(len(positions))
        boundaries = find_run_boundaries(positions)
        return (
            hashes[positions[boundaries[:-1]]],
            positions[boundaries[:-1]],
            boundaries,
        )

    def seeds(self, text: bytes, anchor_counts: Mapping[int, int]) -> list[tuple]:
        """Return `_SEED_FIELDS` tuples for the anchors in `anchor_counts`.

        Identical seeds within a text are merged into one seed with multiple start positions.
        """
        words, starts_by_seed = text.split(), {}
        anchors, positions, boundaries = (
            values.tolist() for values in self.winnow(words)
        )
        for anchor, position, start, end in zip(
            anchors, positions, boundaries, boundaries[1:]
        ):
            if anchor in anchor_counts:
                context = b" ".join(words[start : end - 1 + self.min_words])
                starts_by_seed.setdefault(
                    (anchor, position - start, context), []
                ).append(start)
        return [
            (anchor, anchor_counts[anchor], lead, starts, context)
            for (anchor, lead, context), starts in starts_by_seed.items()
        ]

    def _aligned(self, seeds: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Return a matrix of dictionary-encoded seed words, aligned by anchor and padded with -1, and its vocabulary."""
        word_lists = pc.split_pattern(seeds["words"], " ")
        words = word_lists.flatten().dictionary_encode()
        row = pc.list_parent_indices(word_lists).to_numpy()
        column = (
            np.arange(len(row))
            + (
                self.margin
                - seeds["lead"].to_numpy()
                - word_lists.offsets.to_numpy()[:-1]
            )[row]
        )
        codes = np.full((seeds.num_rows, self.margin + self.min_words), -1, np.int32)
        codes[row, column] = words.indices.to_numpy()
        return codes, words.dictionary

    def extend(self, seeds: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Extend seeds sorted by anchor and yield batches of `_MATCH_COLUMNS`.

        Confirmed duplicates have a null fingerprint; unresolved windows have a non-null one.
        """
        codes, vocabulary = self._aligned(seeds)
        boundaries = find_run_boundaries(seeds["anchor"].to_numpy())
        group = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
        pivot = boundaries[group]
        is_pivot = pivot == np.arange(len(pivot))
        matches_pivot = (codes == codes[pivot]) & (codes >= 0) & ~is_pivot[:, None]
        low = self.margin - np.logical_and.accumulate(
            matches_pivot[:, : self.margin][:, ::-1], axis=1
        ).sum(axis=1)
        high = self.margin + np.logical_and.accumulate(
            matches_pivot[:, self.margin :], axis=1
        ).sum(axis=1)

        starts = seeds["starts"].flatten().to_numpy()
        n_starts = pc.list_value_length(seeds["starts"]).to_numpy()
        base_offset = (
            starts[lengths_to_offsets(n_starts)[:-1]]
            + seeds["lead"].to_numpy()
            - self.margin
        )

        def build_match_batch(
            rows, start, end, anchor=None, fingerprint=None
        ) -> pa.RecordBatch:
            hash_columns = (
                [pa.nulls(len(rows), pa.int64())] * 2
                if anchor is None
                else [anchor, fingerprint]
            )
            columns = [seeds["key"].take(rows), start, end, *hash_columns]
            return pa.record_batch(
                columns, ["key", "start", "end", "anchor", "fingerprint"]
            )

        matched = np.flatnonzero(high - low >= self.min_words)
        yield build_match_batch(
            matched, (base_offset + low)[matched], (base_offset + high)[matched]
        )
        pivots, pivot_low, pivot_high = np.unique(
            np.stack([pivot, low, high])[:, matched], axis=1
        )
        yield build_match_batch(
            pivots, base_offset[pivots] + pivot_low, base_offset[pivots] + pivot_high
        )
        seed_indices = np.repeat(np.arange(len(pivot)), n_starts)
        is_repeated = n_starts[seed_indices] > 1
        yield build_match_batch(
            seed_indices[is_repeated],
            starts[is_repeated],
            (starts + (codes >= 0).sum(axis=1)[seed_indices])[is_repeated],
        )

        is_partial_group = (
            np.add.reduceat(n_starts, boundaries[:-1])[group]
            < seeds["n_uses"].to_numpy()
        )
        has_other_candidates = is_partial_group | (
            ~is_pivot & (np.diff(boundaries)[group] > 2)
        )
        windows = sliding_window_view(codes, self.min_words, axis=1)
        window_starts = np.arange(self.margin + 1)
        is_resolved = (window_starts >= low[:, None]) & (
            window_starts + self.min_words <= high[:, None]
        )
        rows, start_columns = np.nonzero(
            (windows[..., 0] >= 0)
            & (windows[..., -1] >= 0)
            & ~is_resolved
            & has_other_candidates[:, None]
        )
        hashes = hash_words(vocabulary.to_pylist())
        fingerprints = np.zeros(len(rows), np.int64)
        for offset, weight in enumerate(self._weights):
            fingerprints += hashes[codes[rows, start_columns + offset]] * weight
        start = base_offset[rows] + start_columns
        yield build_match_batch(
            rows,
            start,
            start + self.min_words,
            seeds["anchor"].take(rows),
            fingerprints,
        )


def _find_repeated_anchors(
    texts_df: DataFrame, matcher: _SeedMatcher, ws: Workspace
) -> DataFrame:
    """Return, per `key`, a `uses` map from the document's repeated anchors to their corpus-wide counts."""

    @arrow_udf("array<long>")
    def extract_anchors(batch: pa.Array) -> pa.Array:
        anchors = [matcher.winnow(text.split())[0] for text in batch.to_pylist()]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, anchors))), np.concatenate(anchors)
        )

    anchors_df = ws.store(
        texts_df.select("key", extract_anchors("text").alias("anchors"))
    )
    counts_df = (
        anchors_df.select(explode("anchors").alias("anchor")).groupBy("anchor").count()
    )
    repeated_df = ws.store(counts_df.where("count > 1"))
    doc_anchors_df = anchors_df.select(
        "key", explode(array_distinct("anchors")).alias("anchor")
    ).join(repeated_df, "anchor")
    anchor_counts = map_from_entries(collect_set(struct("anchor", "count")))
    return ws.store(doc_anchors_df.groupBy("key").agg(anchor_counts.alias("uses")))


def _find_matches(
    texts_df: DataFrame, matcher: _SeedMatcher, lane_size: int, ws: Workspace
) -> DataFrame:
    """Return the `key`, `start` and `end` of word spans that together cover all duplicate substrings."""
    seed_type = pa.list_(to_arrow_type(StructType.fromDDL(_SEED_FIELDS)))

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = zip(
                batch["text"].to_pylist(), map(dict, batch["uses"].to_pylist())
            )
            seed_lists = pa.array(
                [
                    matcher.seeds(text, anchor_counts)
                    for text, anchor_counts in documents
                ],
                seed_type,
            )
            keys = batch["key"].take(pc.list_parent_indices(seed_lists))
            yield pa.RecordBatch.from_struct_array(seed_lists.flatten()).append_column(
                "key", keys
            )

    def extend_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from matcher.extend(batch)

    candidates_df = join_matching(
        texts_df, _find_repeated_anchors(texts_df, matcher, ws), "key"
    )
    seeds_df = candidates_df.mapInArrow(
        generate_seeds, f"{_SEED_FIELDS}, key {ROW_KEY_TYPE}"
    )
    salt = pmod(xxhash64("key"), ceil(col("n_uses") / lane_size))
    partitioned_df = seeds_df.repartition("anchor", salt).sortWithinPartitions("anchor")
    extended_df = ws.store(partitioned_df.mapInArrow(extend_seeds, _MATCH_COLUMNS))

    unresolved_df = extended_df.where("fingerprint IS NOT NULL")
    join_keys = ["anchor", "fingerprint"]
    duplicates_df = ws.store(
        unresolved_df.groupBy(join_keys).count().where("count > 1")
    )
    return extended_df.where("fingerprint IS NULL").unionByName(
        unresolved_df.join(duplicates_df, join_keys, "left_semi")
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    """Remove word spans from one document and return its `_RESULT_FIELDS`. The text is None if unchanged."""
    if not starts:
        return None, len(text.split()), 0, []
    spans = _merge_spans(zip(starts, ends))
    byte_offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    boundaries = [
        0,
        *(byte_offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(byte_offsets) - 1,
        sum(end - start for start, end in spans),
        spans,
    )


def remove_duplicate_substrings(
    docs_df: DataFrame,
    min_words: int = 35,
    anchor_words: int = 10,
    lane_size: int = 256,
) -> DataFrame:
    """Remove from each `text` every sequence of `min_words` words that also occurs elsewhere, even in the same text.

    All occurrences are removed, including the first, along with their trailing whitespace. Adds `n_words` (before
    removal), `n_removed`, and `repeats`, the maximal removed spans as zero-based word indices with exclusive ends.
    Words are compared exactly, ignoring the whitespace between them. `anchor_words` and `lane_size` (the target number
    of seeds per anchor per task) affect only performance.

    Null text stays null and has no words; text shorter than `min_words` is unchanged. Each input row counts as a
    document and produces one output row, even if its ID is null or duplicated, so duplicate rows match each other and
    lose their text. Other columns are preserved unless their names collide with an output column.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("an anchor needs a word and must fit into a window")
    rows_df = to_working_rows(docs_df)
    with workspace(docs_df.sparkSession) as ws:
        texts_df = rows_df.select("key", text_bytes().alias("text"))
        matches_df = _find_matches(
            texts_df, _SeedMatcher(min_words, anchor_words), lane_size, ws
        )
        doc_matches_df = materialize_for_application(
            matches_df.groupBy("key").agg(
                collect_set(struct("start", "end")).alias("matches")
            )
        )

    result_type = to_arrow_type(StructType.fromDDL(_RESULT_FIELDS))

    @arrow_udf(_RESULT_FIELDS)
    def remove_matches(batch: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, batch.to_pylist(), starts.to_pylist(), ends.to_pylist()),
            result_type,
        )

    result_df = sparse_left_join(rows_df, doc_matches_df, "key").withColumn(
        "result",
        remove_matches.asNondeterministic()(
            text_bytes(), "matches.start", "matches.end"
        ),
    )
    result_cols = {
        name: col("result")[name] for name in ("n_words", "n_removed", "repeats")
    }
    return restore_columns(
        result_df,
        docs_df,
        text=coalesce(col("result.text").cast("string"), "text"),
        **result_cols,
    )
