import re

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm.__main__ import main
from ledgerloom.llm.workspace import materialize_for_application
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_edits,
    make_prose,
    with_clashing_columns,
    make_words,
)

# The low-quality text and the email address are synthetic test data.
INPUT_DOCS = [
    (1, make_prose(1, 200)),
    (2, make_prose(1, 200)),
    (3, apply_edits(make_words(1, 200), 3, 1) + "."),
    (4, " ".join(f"{word}$$$" for word in make_words(4, 100))),
    (5, f"{make_prose(5, 90)} {make_prose(50, 60)}"),
    (6, f"{make_prose(50, 60)} {make_prose(6, 90)}"),
    (7, f"Write to ann@example.org about {make_prose(7, 90)}"),
    (8, make_prose(50, 60)),
]
EXPECTED_CLEANED_TEXTS = {
    1: make_prose(1, 200),
    5: f"{make_prose(5, 90)} ",
    6: make_prose(6, 90),
}

# Words unique to document 7 always co-occur with the email address, so they are redacted along with it.
SHARED_WORDS = set(re.findall(r"\w+", " ".join(EXPECTED_CLEANED_TEXTS.values())))
EXPECTED_CLEANED_TEXTS[7] = (
    f" to [EMAIL]  {' '.join(word if word in SHARED_WORDS else '' for word in make_words(7, 90))}."
)


def test_each_stage_cleans_documents_and_preserves_schema(spark):
    docs = make_documents(spark, INPUT_DOCS + EDGE_CASE_ROWS).withColumns(
        {"n_chars": length("text"), "n_words": lit("mine")}
    )
    input_df = docs = with_clashing_columns(docs)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_for_application(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(
                row.doc_id for row in docs.filter("doc_id BETWEEN 1 AND 8").collect()
            )
        )
    assert ids_by_stage == [
        [1, 2, 3, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        [1, 5, 6, 7],
        [1, 5, 6, 7],
    ]
    actual = docs.collect()
    # The longest edge-case row contains every word of document 7's generated prose, so none is identifying here.
    expected_texts = EXPECTED_CLEANED_TEXTS | {7: f" to [EMAIL]  {make_prose(7, 90)}"}
    assert {
        row.doc_id: row.text for row in actual if row.doc_id in EXPECTED_CLEANED_TEXTS
    } == expected_texts
    assert all(
        (row.n_chars, row.n_words, row.Spans) == (len(row.text), "mine", "mine")
        for row in actual
    )


def test_masks_rare_name_next_to_unique_email_after_deduplication(spark):
    # The name and the email address are synthetic test data.
    pii_text = f"Quillon ann@example.org {make_prose(7, 90)}"
    same_words = " ".join(reversed(make_words(7, 90)))
    docs = make_documents(
        spark, [(1, pii_text), (2, pii_text), (3, same_words), (4, make_prose(4, 90))]
    )
    for stage in (
        corpus_pipeline.drop_duplicates,
        corpus_pipeline.cut_repeats,
        corpus_pipeline.mask_personal_data,
    ):
        docs = materialize_for_application(stage(spark, docs, ""))
    assert dict(docs.collect()) == {
        1: f" [EMAIL] {make_prose(7, 90)}",
        3: same_words,
        4: make_prose(4, 90),
    }


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.cut_repeats, corpus_pipeline.mask_personal_data]
)
def test_editing_stages_keep_null_and_empty_texts(spark, stage):
    assert (
        sorted(stage(spark, make_documents(spark, EDGE_CASE_ROWS[:5]), "").collect())
        == EDGE_CASE_ROWS[:5]
    )


@pytest.mark.parametrize(
    ("rows", "cleaned"), [(INPUT_DOCS, EXPECTED_CLEANED_TEXTS), ([], {})]
)
def test_pipeline_packs_cleaned_documents(spark, tmp_path, word_bpe, rows, cleaned):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    reference = Tokenizer.from_file(word_bpe)
    assert {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    } == {doc_id: [*reference.encode(text).ids, 1] for doc_id, text in cleaned.items()}


def test_cli_writes_query_result(spark, tmp_path):
    make_documents(spark, INPUT_DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    main(["quality_verdicts", str(tmp_path), str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).filter("NOT kept").select(
        "doc_id"
    ).collect() == [(4,)]
