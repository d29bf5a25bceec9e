import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ledgerloom.llm import queries
from ledgerloom.llm.vantage_tree import TreeSearch, build_tree
from ledgerloom.llm.vector_search import build_index, search_index
from ledgerloom.operators.rows import literal_table
from tests.llm.texts import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def cosine(a, b) -> float:
    return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))


def brute_force_nearest(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidate_ids = (
            n for n in vectors if n != query_id and len(vectors[n]) == len(query)
        )
        ranked = sorted((-cosine(query, vectors[n]), n) for n in candidate_ids)[:k]
        rows += [
            (query_id, rank, n, pytest.approx(-score, abs=1e-12))
            for rank, (score, n) in enumerate(ranked, 1)
        ]
    return rows


def test_relaxation_reduces_comparisons_and_misses_only_distant_neighbours():
    vectors = np.random.default_rng(0).normal(size=(4000, 6))
    ids = np.arange(4000)
    tree = dict(build_tree(ids, vectors, leaf_size=16))
    exact, relaxed_2x, relaxed_8x = (
        TreeSearch(tree, ids[:200], vectors[:200], 5, factor) for factor in (1, 2, 8)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (exact.ids == np.argsort(-unit_vectors[:200] @ unit_vectors.T)[:, 1:6]).all()
    assert (
        relaxed_8x.n_compared
        < relaxed_2x.n_compared
        < exact.n_compared
        < 0.3 * 200 * 4000
    )
    assert (exact.ids[:, :, None] == relaxed_2x.ids[:, None]).any(axis=2).mean() > 0.9
    missed = ~(exact.ids[:, :, None] == relaxed_8x.ids[:, None]).any(axis=2)
    assert (
        missed.any()
        and (8 * np.sqrt(1 - exact.scores) > np.sqrt(1 - relaxed_8x.scores[:, -1:]))[
            missed
        ].all()
    )


def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(spark):
    rng = np.random.default_rng(1)
    duplicate_vector = rng.normal(size=8).tolist()
    vectors = {
        n: duplicate_vector if n % 3 == 0 else rng.normal(size=8).tolist()
        for n in range(-100, 500)
    }
    df = literal_table(spark, vectors.items(), SCHEMA)
    index = build_index(df, shard_values=1000, leaf_size=8)
    result_df = search_index(
        index, df.filter("vec_id % 10 = 0"), k=5, relaxation=1, block_size=25
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_nearest(
        vectors, range(-100, 500, 10), 5
    )


def test_ignores_invalid_vectors(spark):
    valid = {1: [1.0, 0.0], 2: [3.0, 4.0], 3: [-1.0, 0.0], 4: [1.0, 2.0, 3.0]}
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    rows = [
        *(valid | {2: [3e300, 4e300]}).items(),
        (1, valid[1]),
        (None, [1.0, 1.0]),
        *invalid,
    ]
    df = with_clashing_columns(literal_table(spark, rows, SCHEMA))
    assert sorted(
        map(tuple, search_index(build_index(df), df).collect())
    ) == brute_force_nearest(valid, valid, 5)


def test_indexes_and_queries_all_vectors_of_skewed_id(spark):
    rng = np.random.default_rng(2)
    rows = [(0 if n % 3 == 0 else n, rng.normal(size=4).tolist()) for n in range(300)]
    df = literal_table(spark, rows + rows[:30], SCHEMA)
    index = build_index(df, shard_values=4 * len(rows) // 3, leaf_size=8)
    shard_sizes = dict(
        index.filter("radius IS NULL")
        .groupBy("shard")
        .agg(F.sum(length("ids") / 8))
        .collect()
    )
    assert (
        len(shard_sizes) == 3
        and sum(shard_sizes.values()) == len(rows)
        and max(shard_sizes.values()) < 130
    )

    expected = []
    for query_id in sorted({n for n, _ in rows if n < 30}):
        query_vectors = [vector for n, vector in rows if n == query_id]
        best_scores = dict(
            sorted(
                (n, cosine(query, vector))
                for query in query_vectors
                for n, vector in rows
                if n != query_id
            )
        )
        ranked = sorted(best_scores, key=lambda n: (-best_scores[n], n))[:5]
        expected += [
            (query_id, rank, n, pytest.approx(best_scores[n], abs=1e-12))
            for rank, n in enumerate(ranked, 1)
        ]
    result_df = search_index(index, df.filter("vec_id < 30"), block_size=25)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_top_k_results_are_deduplicated_by_id():
    ids = np.array([7] * 20 + [1, 2, 3])
    angles = np.linspace(0.1, 1.5, 23)
    tree = dict(
        build_tree(ids, np.column_stack([np.cos(angles), np.sin(angles)]), leaf_size=4)
    )
    search = TreeSearch(tree, np.array([9]), np.array([[1.0, 0.0]]), 3, 1)
    assert search.ids.tolist() == [[7, 1, 2]]
    np.testing.assert_allclose(search.scores[0], np.cos(angles[[0, 20, 21]]))


def test_empty_input_returns_no_neighbours(spark):
    empty_df, single_row_df = (
        literal_table(spark, rows, SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert (
        search_index(build_index(empty_df), single_row_df).collect()
        == search_index(build_index(single_row_df), empty_df).collect()
        == []
    )


def test_nearest_vectors_query_has_at_least_90_percent_recall(spark, sample_dir):
    vectors = dict(
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (row[0], row[2])
        for row in brute_force_nearest(vectors, [n for n in vectors if n % 50 == 0], 5)
    }
    actual = queries.nearest_vectors(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            cosine(vectors[row.query_id], vectors[row.vec_id]), abs=1e-12
        )
