"""BPE encoding and decoding, with chunk-level deduplication so that repeated text is encoded only once.

1. Split each text using content-defined chunking with a rolling hash, so a passage is split the same way wherever
   it occurs. Only chunk fingerprints are shuffled.
2. Read each chunk that occurs more than once in the corpus from a single document and encode it once.
3. Join the token ids of the shared chunks back to each document and encode the text between them.
4. A chunk boundary may split a word or special token. Re-encode an expanding window around each boundary until the
   ids converge, which gives exactly the same ids as encoding the whole text.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    octet_length,
    struct,
    substring,
    transform,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from ledgerloom.llm.batches import to_binary_array, get_offsets_and_bytes
from ledgerloom.llm.corpus import (
    ROW_KEY_TYPE,
    restore_columns,
    text_bytes,
    to_working_rows,
)
from ledgerloom.llm.sparse_join import sparse_left_join, join_matching_deduplicated
from ledgerloom.llm.tokenizer import ID_TYPE, BatchTokenizer
from ledgerloom.llm.words import position_weights
from ledgerloom.llm.workspace import materialize_for_application, workspace

_GEAR_TABLE = (position_weights(256) >> 32).astype(np.uint32)


def find_chunk_boundaries(text: bytes, mean_bytes: int) -> list[int]:
    """Return each chunk's start offset, followed by the text length. Boundaries never split a UTF-8 character.

    A boundary is placed wherever the gear hash of the previous 32 bytes is below a threshold, unless that would
    create a chunk smaller than a quarter of `mean_bytes`.
    """
    data = np.frombuffer(text, np.uint8)
    min_bytes = mean_bytes // 4 + 1
    rolling_hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundaries = [0]
    for offset in (
        np.flatnonzero(rolling_hashes < 2**32 // (mean_bytes - min_bytes + 2)) + 1
    ).tolist():
        if (
            boundaries[-1] + min_bytes <= offset <= len(text) - min_bytes
            and text[offset] & 0xC0 != 0x80
        ):
            boundaries.append(offset)
    return [*boundaries, len(text)] if text else boundaries


def _chunk_documents(working_df: DataFrame, mean_bytes: int) -> DataFrame:
    """Return one row per chunk with its document `key`, `start` and `end` byte offsets, and `fingerprint`."""

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                (row_index, start, end, xxh3_128_digest(text[start:end]))
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start, end in pairwise(find_chunk_boundaries(text, mean_bytes))
            ]
            if chunks:
                row_indices, *columns = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    [batch["key"].take(row_indices), *columns],
                    ["key", "start", "end", "fingerprint"],
                )

    texts = working_df.select("key", text_bytes().alias("text"))
    return texts.mapInArrow(
        chunk_batches, f"key {ROW_KEY_TYPE}, start long, end long, fingerprint binary"
    )


def _encode_shared_chunks(
    working_df: DataFrame, shared_chunks: DataFrame, tokenizer: BatchTokenizer
) -> DataFrame:
    """Return the token `ids` for each `fingerprint` by encoding the single occurrence listed in `shared_chunks`."""

    @arrow_udf("binary")
    def encode(chunks: pa.Array) -> pa.Array:
        return to_binary_array(*tokenizer.encode(chunks))

    chunks_by_doc = shared_chunks.groupBy("key").agg(
        collect_list(struct("fingerprint", "start", "end")).alias("wanted")
    )
    source_docs = join_matching_deduplicated(
        working_df.select("key", text_bytes().alias("text")), chunks_by_doc, "key"
    )

    def extract_chunk(chunk: Column) -> Column:
        content = substring(
            "text",
            (chunk["start"] + 1).cast("int"),
            (chunk["end"] - chunk["start"]).cast("int"),
        )
        return struct(
            chunk["fingerprint"].alias("fingerprint"), content.alias("content")
        )

    chunk_contents = source_docs.select(inline(transform("wanted", extract_chunk)))
    return chunk_contents.select("fingerprint", encode("content").alias("ids"))


def merge_encoded_parts(parts: Sequence[bytes], tokenizer: BatchTokenizer) -> bytes:
    """Merge separately encoded parts into the token ids of the whole text, re-encoding around each boundary."""
    input_ids = array("I", b"".join(parts))
    token_bytes = tokenizer.spellings
    merged_ids, cursor, boundary = array("I"), 0, 0
    for part in parts[:-1]:
        boundary += len(part) // ID_TYPE.itemsize
        if not cursor < boundary < len(input_ids):
            continue
        merged_ids += input_ids[cursor:boundary]
        start, cursor, converged = len(merged_ids), boundary, False
        while not converged:
            start = next(
                (
                    i
                    for i in range(start - 1, 0, -1)
                    if tokenizer.starts_word(merged_ids[i - 1], merged_ids[i])
                ),
                0,
            )
            word_starts = (
                i
                for i in range(cursor + 1, len(input_ids))
                if tokenizer.starts_word(input_ids[i - 1], input_ids[i])
            )
            end = next(word_starts, len(input_ids))
            window_ids = merged_ids[start:] + input_ids[cursor:end]
            reencoded_ids = array(
                "I",
                tokenizer.encode_text(
                    b"".join(map(token_bytes.__getitem__, window_ids)).decode()
                ),
            )
            merged_ids[start:], cursor, converged = (
                reencoded_ids,
                end,
                reencoded_ids == window_ids,
            )
    return (merged_ids + input_ids[cursor:]).tobytes()


def _encode_with_reused_chunks(
    texts: list[bytes],
    reused_chunks: list[list[dict] | None],
    tokenizer: BatchTokenizer,
) -> Iterator[bytes]:
    """Encode the gaps between each text's reused chunks and yield its merged token ids."""
    gaps = []
    for text, chunks in zip(texts, reused_chunks):
        boundaries = [
            0,
            *(chunk[field] for chunk in chunks or () for field in ("start", "end")),
            len(text),
        ]
        gaps += (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    gap_ids = iter(
        to_binary_array(
            *tokenizer.encode(pa.array(gaps, pa.large_binary()))
        ).to_pylist()
    )
    for chunks in reused_chunks:
        parts = [next(gap_ids)]
        for chunk in chunks or ():
            parts += (chunk["ids"], next(gap_ids))
        yield merge_encoded_parts(parts, tokenizer)


def _require_lossless(tokenizer: BatchTokenizer) -> None:
    if not tokenizer.is_lossless:
        raise ValueError(
            "the ids of this tokenizer do not spell the text that they came from"
        )


def encode_documents(
    docs: DataFrame, tokenizer: BatchTokenizer, chunk_bytes: int = 1024
) -> DataFrame:
    """Tokenize each document, adding `ids`, `n_tokens` and `n_shared_chunks` (the number of reused chunks).

    The ids are little-endian unsigned 32-bit integers and match the output of the `tokenizers` library without added
    special tokens, truncation or padding. `chunk_bytes` sets the mean chunk size and affects performance, not the ids.

    Null or empty text produces no tokens. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are preserved unless their names collide with a result column.
    """
    _require_lossless(tokenizer)
    working_df = to_working_rows(docs)
    with workspace(docs.sparkSession) as scratch:
        chunks = scratch.store(_chunk_documents(working_df, chunk_bytes))
        first_occurrence = F.min(struct("key", "start", "end")).alias("first_use")
        chunk_counts = chunks.groupBy("fingerprint").agg(
            count("*").alias("n_uses"), first_occurrence
        )
        shared_chunks = materialize_for_application(
            chunk_counts.filter("n_uses > 1").select("fingerprint", "first_use.*")
        )
        occurrences = materialize_for_application(
            chunks.join(shared_chunks, "fingerprint", "left_semi")
            .repartition("key")
            .distinct()
        )

    sorted_chunks = array_sort(collect_list(struct("start", "end", "ids"))).alias(
        "reused"
    )
    reused_chunks = (
        occurrences.join(
            _encode_shared_chunks(working_df, shared_chunks, tokenizer), "fingerprint"
        )
        .groupBy("key")
        .agg(sorted_chunks)
    )

    @arrow_udf("binary")
    def encode(texts: pa.Array, chunk_lists: pa.Array) -> pa.Array:
        return pa.array(
            _encode_with_reused_chunks(
                texts.to_pylist(), chunk_lists.to_pylist(), tokenizer
            ),
            pa.binary(),
        )

    encoded_df = sparse_left_join(
        working_df, reused_chunks, "key", keys=occurrences
    ).withColumn("ids", encode(text_bytes(), "reused"))
    return restore_columns(
        encoded_df,
        docs,
        ids=col("ids"),
        n_tokens=(octet_length("ids") / ID_TYPE.itemsize).cast("long"),
        n_shared_chunks=zeroifnull(array_size("reused")).cast("long"),
    )


def decode_token_ids(ids: Column | str, tokenizer: BatchTokenizer) -> Column:
    """Decode a column of token ids to text, including special tokens. Null input returns null.

    Unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    _require_lossless(tokenizer)

    @arrow_udf("string")
    def decode(encoded: pa.Array) -> pa.Array:
        offsets, data = get_offsets_and_bytes(encoded.fill_null(b""))
        return pc.if_else(
            encoded.is_valid(),
            tokenizer.decode(offsets // ID_TYPE.itemsize, data.view(ID_TYPE)),
            None,
        )

    return decode(ids)
