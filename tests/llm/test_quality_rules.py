import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, struct

from ledgerloom.llm import queries
from ledgerloom.llm.label_model import AGAINST, fit_label_model
from ledgerloom.llm.quality import QualityReview, measure
from ledgerloom.operators.rows import literal_table
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_prose,
    with_clashing_columns,
    make_words,
)


@settings(max_examples=300)
@given(st.text("ab#é  \n\n\t\r\x0b\x1c", max_size=60))
def test_quality_counts_match_reference(text):
    assert measure(text.encode())[:5] == plain.quality_counts(text)[:5]


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.6, "d": 0.6, "e": 0.55}
    y_true = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = np.stack(
        [
            np.where(rng.random(20_000) < p, y_true, -y_true)
            * (rng.random(20_000) < 0.8)
            for p in accuracies.values()
        ],
        1,
    )
    df = literal_table(
        spark,
        np.column_stack([votes, y_true]).tolist(),
        "a int, b int, c int, d int, e int, y int",
    )
    model = fit_label_model(df.drop("y"))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares[1] == pytest.approx(0.7, abs=0.02)
    n_correct = df.filter(
        (model.posterior(struct(*accuracies)) > 0.5) == (col("y") == 1)
    ).count()
    assert n_correct > 1.05 * ((votes.sum(axis=1) >= 0) == (y_true == 1)).sum()


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    # The corrupted texts are synthetic test data.
    rows = [
        *((n, make_prose(n, 60 + n)) for n in range(40)),
        (100, " ".join(f"{word}###" for word in make_words(100, 80))),
        (101, " | ".join(word for word in make_words(101, 80) if len(word) > 3)),
        (102, " ".join(make_words(102, 80))),
        (103, make_prose(103, 49)),
        (104, make_prose(104, 50)),
        (105, f"{make_prose(105, 25)} " * 2 + make_prose(106, 50)),
        (106, f"{make_prose(105, 25)} " * 2 + make_prose(106, 49)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    review = QualityReview(docs)
    scores = review.scores().collect()
    by_id = {row.doc_id: row for row in scores}
    assert [by_id[n].kept for n in range(100, 107)] == [
        False,
        False,
        True,
        False,
        True,
        True,
        False,
    ]
    assert [by_id[n].base_failed for n in range(100, 107)] == [
        False,
        False,
        False,
        True,
        False,
        False,
        True,
    ]
    assert by_id[102].votes.line_ends == AGAINST and all(
        by_id[n].kept for n in range(40)
    )
    assert len(scores) == len(rows) and (by_id[-5].n_words, by_id[-5].kept) == (
        0,
        False,
    )
    filtered_df = review.kept_documents()
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df.select("doc_id", "kept").collect()) == sorted_rows(
        (row.doc_id, "mine") for row in scores if row.kept
    )


@pytest.mark.parametrize("n_documents", [0, 1, 200])
def test_keeps_all_documents_in_clean_corpus(spark, n_documents):
    docs = make_documents(
        spark, [(n, make_prose(n, 60 + n)) for n in range(n_documents)]
    )
    assert QualityReview(docs).kept_documents().count() == n_documents


def test_quality_verdicts_query_matches_reference_counts_and_held_out_labels(
    spark, sample_dir, sample_texts
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert sorted(row[:7] for row in verdicts_df.collect()) == sorted(
        (doc_id, *plain.quality_counts(text)) for doc_id, text in sample_texts.items()
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05
