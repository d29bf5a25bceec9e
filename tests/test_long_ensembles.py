import tracemalloc

import numpy as np
from ledgerloom.models.ensemble import LEAF_SENTINEL, TreeEnsemble


def make_stumps(n_trees: int) -> TreeEnsemble:
    node_ids = np.arange(3 * n_trees)
    is_split = node_ids % 3 == 0
    left, right = (np.where(is_split, node_ids + offset, node_ids) for offset in (1, 2))
    threshold, value = np.random.default_rng(0).normal(size=(2, len(node_ids)))
    feature = np.where(is_split, 0, LEAF_SENTINEL)
    cover = 1.0 + is_split
    return TreeEnsemble(
        ("x",),
        node_ids[is_split],
        feature,
        threshold,
        left,
        right,
        value,
        cover,
        first_tree_rate=0.05,
    )


def test_predict_does_not_allocate_full_row_by_tree_matrix():
    trees = make_stumps(3000)
    matrix = np.random.default_rng(1).normal(size=(1000, 1))
    tracemalloc.start()
    predictions, (_, peak_bytes) = (
        trees.predict(matrix),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert peak_bytes < 8 * len(matrix) * trees.n_trees / 4
    np.testing.assert_array_equal(predictions, trees.tree_outputs(matrix).sum(axis=1))
