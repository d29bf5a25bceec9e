import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.packing import (
    assemble_sequences,
    partition_into_groups,
    first_fit_decreasing,
    pack_documents,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_prose,
    with_clashing_columns,
)


def filled_lengths(pieces: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


def test_packs_each_token_once_regardless_of_partitioning(spark, word_bpe, configure):
    rows = [*((n, make_prose(n, 3 * n)) for n in range(60)), *EDGE_CASE_ROWS]
    reference = Tokenizer.from_file(word_bpe)
    docs = with_clashing_columns(make_documents(spark, rows))
    pieces = pack_documents(
        docs, word_bpe, sequence_length=128, group_bytes=50_000
    ).collect()
    encoded = [
        (doc_id, [*reference.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, *np.frombuffer(p.ids, "<u4")) for p in pieces
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    assert max(filled_lengths(pieces).values()) == 128
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    repacked_df = pack_documents(
        docs.repartition(5), word_bpe, sequence_length=128, group_bytes=50_000
    )
    assert sorted_rows(repacked_df.collect()) == sorted_rows(pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark, word_bpe):
    docs = make_documents(spark, [(1, "a " * 10), (2, "a " * 7), (3, "a")])
    sequences = (
        assemble_sequences(pack_documents(docs, word_bpe, 16), 16, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    [token_id] = Tokenizer.from_file(word_bpe).encode("a").ids
    assert [
        (row.doc_ids, row.offsets, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ] == [
        ([1, 3], [0, 11], 13, [token_id] * 10 + [1, token_id, 1, 7, 7, 7]),
        ([2], [0], 8, [token_id] * 7 + [1]),
    ]


def test_empty_input_returns_no_sequences(spark, word_bpe):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), word_bpe)
        ).collect()
        == []
    )


def test_packed_pieces_query_packs_all_documents_with_little_padding(
    spark, sample_dir, sample_texts, word_bpe
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    reference = Tokenizer.from_file(word_bpe)
    ids = {
        doc_id: np.array([*reference.encode(text).ids, 1], "<u4")
        for doc_id, text in sample_texts.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    token_counts = filled_lengths(pieces).values()
    assert sum(token_counts) == sum(map(len, ids.values()))
    assert max(token_counts) <= 2048 and sum(token_counts) > 0.99 * 2048 * len(
        token_counts
    )


def test_duplicate_rows_do_not_skew_groups(spark, word_bpe):
    rows = [
        *((n, make_prose(n, 30)) for n in range(1000)),
        *[(7, make_prose(7, 30))] * 701,
        *[(None, None)] * 1003,
    ]
    docs = make_documents(spark, rows)
    group_bytes = 20_000
    grouped_rows = partition_into_groups(docs, group_bytes).collect()
    assert Counter(
        (row.doc_id, row.text.decode() or None) for row in grouped_rows
    ) == Counter(rows)
    group_sizes = Counter(row.group for row in grouped_rows)
    assert max(group_sizes.values()) < 2 * len(rows) / len(group_sizes)
    pieces, repacked = (
        pack_documents(docs.repartition(n), word_bpe, group_bytes=group_bytes).collect()
        for n in (2, 5)
    )
    assert Counter(pieces) == Counter(repacked)
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_partition_count_scales_with_group_count(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'' AS text")
    n_coarse, n_medium, n_fine = (
        partition_into_groups(docs, size).rdd.getNumPartitions()
        for size in (1 << 20, 64_000, 8)
    )
    assert (n_coarse, n_medium, n_fine) == (1, 4, 1000)
