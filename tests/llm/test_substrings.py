import random

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.substrings import remove_duplicate_substrings
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_prose,
    with_clashing_columns,
    make_words,
)


def assert_matches_brute_force(actual: list, rows: list[tuple], min_words: int) -> None:
    expected_words = plain.remove_repeated_ngrams([text for _, text in rows], min_words)
    assert sorted_rows(
        (r.doc_id, r.n_words, r.n_words - r.n_removed, plain.words_of(r.text))
        for r in actual
    ) == (
        sorted_rows(
            (doc_id, len(plain.words_of(text)), len(words), words)
            for (doc_id, text), words in zip(rows, expected_words)
        )
    )


def test_removal_handles_threshold_boundary_and_edge_cases(spark):
    at_threshold = " ".join(make_words(1, 35))
    below_threshold = " ".join(make_words(2, 34))
    rows = [
        (1, f"First\nline  here {at_threshold} and\tthe rest."),
        (2, at_threshold.replace(" ", "\n")),
        (3, f"a {below_threshold} b"),
        (4, f"c {below_threshold} d"),
        (5, at_threshold.upper()),
        (6, f"{make_prose(3, 50)} between {make_prose(3, 50)}"),
        (7, "echo " * 35),
        (8, "again " * 36),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    cleaned_df = remove_duplicate_substrings(docs)
    assert cleaned_df.columns == [*docs.columns, "n_words", "n_removed", "repeats"]
    assert_matches_brute_force(actual := cleaned_df.collect(), rows, 35)
    by_id = {row.doc_id: row for row in actual}
    assert (by_id[1].text, by_id[1].repeats, by_id[1].result) == (
        "First\nline  here and\tthe rest.",
        [(3, 38)],
        "mine",
    )
    assert (by_id[6].text, by_id[6].repeats) == ("between ", [(0, 50), (51, 101)])
    assert [by_id[doc_id].n_removed for doc_id in (3, 5, 7, 8)] == [0, 0, 0, 36]
    assert by_id[-5].text is None


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "lane_size"),
    [(12, 3, 256), (12, 7, 2), (11, 11, 4), (13, 1, 50)],
)
def test_finds_duplicates_that_do_not_match_pivot(
    spark, configure, min_words, anchor_words, lane_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(anchor_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), min_words, anchor_words, lane_size
    ).collect()
    assert (
        0.2
        < sum(row.n_removed for row in actual) / sum(row.n_words for row in actual)
        < 0.98
    )
    assert_matches_brute_force(actual, rows, min_words)


def test_removes_frequent_passage_from_all_documents(spark):
    rows = [
        (
            n,
            f"{make_prose(n, 20)} {' '.join(make_words(999, 70)[n % 30 :])} {make_prose(-n, n % 40)}",
        )
        for n in range(1, 300)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            make_documents(spark, rows), lane_size=16
        ).collect(),
        rows,
        35,
    )


@pytest.mark.parametrize("rows", [[], [(1, make_prose(1, 100))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        remove_duplicate_substrings(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
        == rows
    )


def test_repeated_passages_query_reports_remaining_words(
    spark, sample_dir, sample_texts
):
    word_counts = [len(plain.words_of(t)) for t in sample_texts.values()]
    expected_words = plain.remove_repeated_ngrams(sample_texts.values(), 35)
    assert sorted_rows(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == sorted_rows(
        (doc_id, n_words, n_words - len(words), plain.sha256(" ".join(words)))
        for doc_id, n_words, words in zip(sample_texts, word_counts, expected_words)
    )
