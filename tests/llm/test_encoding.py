from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm import bpe, queries
from ledgerloom.llm.tokenizer import BatchTokenizer
from ledgerloom.operators.rows import literal_table
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_prose,
    with_clashing_columns,
)

FRAGMENTS = [
    *"   \n\n\t\r.,;!?\"'()#-0123aAzéÉßİıſŉǅΣσжЖ×漢😀\u0338\u0301  \u3000\x85\x1f\u180e",
    *(
        "the",
        "THE",
        "'s",
        "'ll",
        "aaaaaaa",
        "x" * 50,
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="module")
def tokenizer(spark, byte_bpe):
    return BatchTokenizer(spark, byte_bpe)


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_batch_encoding_matches_reference_tokenizer(spark, request, name):
    path = request.getfixturevalue(name)
    batch_tokenizer = BatchTokenizer(spark, path)
    reference = Tokenizer.from_file(path)

    @settings(max_examples=150)
    @given(st.lists(TEXTS, max_size=12))
    def check(texts):
        offsets, ids = batch_tokenizer.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            reference.encode(t).ids for t in texts
        ]

    check()


def test_merged_parts_match_full_encoding_for_any_split(tokenizer, library):
    @settings(max_examples=600)
    @given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 9))
    def check(texts, step):
        full_text = "".join(texts)
        for parts in (
            texts,
            [
                full_text[start : start + step]
                for start in range(0, len(full_text) + 1, step)
            ],
        ):
            encoded = [as_bytes(library.encode(part).ids) for part in parts]
            assert bpe.merge_encoded_parts(encoded, tokenizer) == as_bytes(
                library.encode(full_text).ids
            )

    check()


def test_chunk_boundaries_are_shift_resistant():
    passage = make_prose(1, 3000).encode()
    original_chunks, shifted_chunks = (
        {
            text[start:end].decode()
            for start, end in pairwise(bpe.find_chunk_boundaries(text, 256))
        }
        for text in (passage, b"Some other opening. " + passage + b" And an end.")
    )
    assert len(original_chunks) > 40 and len(original_chunks - shifted_chunks) <= 3


@pytest.mark.parametrize("chunk_bytes", [16, 1024])
def test_document_encoding_matches_reference_and_round_trips(
    spark, tokenizer, library, chunk_bytes
):
    shared = make_prose(1, 1500) + "<|endoftext|>" + "漢字😀" * 600
    rows = [
        (1, shared),
        (2, f"Before. {shared}\n\nAfter."),
        (3, shared * 2),
        (4, make_prose(2, 3)),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = bpe.encode_documents(
        with_clashing_columns(make_documents(spark, rows)), tokenizer, chunk_bytes
    )
    actual = encoded_df.withColumn(
        "again", bpe.decode_token_ids("ids", tokenizer)
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(rows)
    for row in actual:
        ids = library.encode(row.text or "").ids
        assert (row.ids, row.n_tokens, row.again, row.key) == (
            as_bytes(ids),
            len(ids),
            row.text or "",
            "mine",
        )
        assert row.n_shared_chunks > 3 or row.doc_id not in (1, 2, 3)


def test_decoding_truncated_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    id_lists = [library.encode("a 😀").ids[:-1], [60_000, 64, 50_256], []]
    df = literal_table(
        spark, [*((as_bytes(ids),) for ids in id_lists), (None,)], "ids binary"
    )
    decoded = [
        row[0] for row in df.select(bpe.decode_token_ids("ids", tokenizer)).collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        None,
    ]


def test_rejects_unsupported_tokenizers(spark, byte_bpe, word_bpe, tmp_path):
    with pytest.raises(ValueError, match="do not spell"):
        bpe.encode_documents(make_documents(spark, []), BatchTokenizer(spark, word_bpe))
    prefix_space_tokenizer = Tokenizer.from_file(byte_bpe)
    prefix_space_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="does not split"):
        BatchTokenizer(spark, str(tmp_path / "prefixing.json"))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode_documents(make_documents(spark, []), tokenizer).collect() == []


def test_token_round_trip_query_reports_id_and_text_digests(
    spark, sample_dir, sample_texts, library
):
    encoded = {
        doc_id: library.encode(text).ids for doc_id, text in sample_texts.items()
    }
    assert sorted(
        row[:4] for row in queries.token_round_trip(spark, sample_dir).collect()
    ) == sorted(
        (
            doc_id,
            len(ids),
            plain.sha256(as_bytes(ids)),
            plain.sha256(sample_texts[doc_id]),
        )
        for doc_id, ids in encoded.items()
    )
