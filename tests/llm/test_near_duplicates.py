import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from ledgerloom.llm.shingles import (
    NARROW,
    WIDE,
    SimilarityConfig,
    build_bitmap,
    find_candidate_pairs,
)
from ledgerloom.llm.workspace import workspace
from ledgerloom.operators.rows import literal_table
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_edits,
    sorted_rows,
    make_prose,
    with_clashing_columns,
    make_words,
)


def passes_bitmap_filter(
    left: set[int], right: set[int], bits_per_shingle: int
) -> bool:
    sizes = np.array([len(left), len(right)])
    all_true = np.ones(2, bool)
    bitmaps = np.array(
        [
            build_bitmap(np.array(sorted(hashes)), bits_per_shingle)
            for hashes in (left, right)
        ],
        object,
    )
    tile = dict(
        size=sizes,
        reach=sizes,
        host=all_true,
        left=all_true,
        right=all_true,
        component=np.arange(2),
        bitmap=bitmaps,
    )
    return len(find_candidate_pairs(tile, SimilarityConfig())[0]) == 1


@settings(max_examples=200)
@given(
    st.integers(0, 2**32),
    st.integers(4, 600),
    st.floats(0, 1),
    st.sampled_from([NARROW, WIDE]),
)
def test_bitmap_filter_keeps_similar_pairs_and_prunes_disjoint_pairs(
    seed, n_shared, split_ratio, bits_per_shingle
):
    hashes = (
        np.random.default_rng(seed).integers(-(2**63), 2**63, 3 * n_shared).tolist()
    )
    shared = set(hashes[:n_shared])
    unique = hashes[n_shared : n_shared + n_shared // 4]
    split = int(split_ratio * n_shared / 4)
    assert passes_bitmap_filter(
        shared | set(unique[:split]), shared | set(unique[split:]), bits_per_shingle
    )
    assert not passes_bitmap_filter(shared, set(hashes[-n_shared:]), bits_per_shingle)


def test_grouping_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    base = make_words(1, 104)
    rows = [
        (10, " ".join(base)),
        (11, " ".join(base[:84])),
        (12, " ".join(base[21:])),
        (13, "\n\t".join(base).replace("a", "A")),
        (14, " ".join(base).upper()),
        (20, "two words"),
        (21, " Two  WORDS "),
        (22, "words two"),
        (23, None),
        (24, make_prose(904, 70)),
        (25, make_prose(901, 80)),
        *EDGE_CASE_ROWS,
    ]
    actual = find_near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(plain.near_duplicate_clusters(rows))
    component_by_id = {row.doc_id: row.component_id for row in actual}
    assert {
        11: 10,
        12: 12,
        13: 10,
        14: 14,
        21: 20,
        22: 22,
        23: 23,
        24: -8,
        25: 25,
    }.items() <= component_by_id.items()


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(SimilarityConfig(), 4), (SimilarityConfig(2, 90), 256), (SimilarityConfig(), 1)],
)
def test_grouping_many_borderline_duplicates_matches_brute_force(
    spark, similarity, block_size
):
    texts = [
        apply_edits(make_words(n % 3, 150)[: 150 - n % 11], n, 1 + n % 4)
        for n in range(150)
    ]
    texts += [
        " ".join(make_words(7, 500)[start : start + 100]) for start in range(0, 400, 9)
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    expected = plain.near_duplicate_clusters(
        rows, similarity.shingle_words, similarity.percent
    )
    assert 4 < len({component for _, _, component in expected}) < 150
    result_df = find_near_duplicate_groups(
        make_documents(spark, rows), similarity, block_size
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(n, apply_edits(make_words(1, 200), n, n % 2)) for n in range(9)]
    docs = with_clashing_columns(make_documents(spark, duplicates + EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [0, -1, -2, -3, -4, -5, -7, -8, 2**62, None, None]
    assert sorted_rows(
        deduplicated_df.select("doc_id", "key").collect()
    ) == sorted_rows((n, "mine") for n in expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((250, n) for n in range(200, 300)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    with workspace(spark) as ws:
        actual = dict(
            connected_components(
                literal_table(spark, edges, "a long, b long"), ws, last_links=3
            ).collect()
        )
    assert actual == {
        node: component for node, component in expected.items() if node != component
    }


def test_near_duplicates_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = plain.near_duplicate_clusters(list(sample_texts.items()))
    assert sorted_rows(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == sorted_rows(expected)
