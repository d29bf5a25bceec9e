"""A vantage-point tree (Yianilos, 1993) over normalized vectors, with batched nearest-neighbor search.

The metric is the chord distance sqrt(2 - 2 cos). Unlike cosine distance it satisfies the triangle inequality, and it
ranks neighbors the same way. Nodes are numbered from 1, with the children of n at 2n (inner) and 2n + 1 (outer).
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Upper bounds on the rounding error of a cosine and of a near-zero chord distance. Nothing is pruned within them.
_COSINE_TOLERANCE = 1e-12
_CHORD_TOLERANCE = 1e-5

_PAIR_BATCH_SIZE = 4096


class Node(NamedTuple):
    """A leaf stores its vectors and has no radius. An internal node stores its vantage point, also kept in a leaf."""

    radius: float | None
    ids: np.ndarray
    vectors: np.ndarray


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow when squaring. Cosine similarities are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int, node_id: int = 1
) -> Iterator[tuple[int, Node]]:
    """Yield the nodes of a balanced tree. Each vantage point is the vector farthest from the mean direction."""
    if len(ids) <= leaf_size:
        yield node_id, Node(None, ids, vectors)
        return
    unit_vectors = _directions(vectors)
    vantage_index = (unit_vectors @ unit_vectors.mean(axis=0)).argmin()
    distances = _chord_distance(unit_vectors @ unit_vectors[vantage_index])
    inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
    yield node_id, Node(
        float(distances[outer[0]]), ids[[vantage_index]], vectors[[vantage_index]]
    )
    yield from build_tree(ids[inner], vectors[inner], leaf_size, 2 * node_id)
    yield from build_tree(ids[outer], vectors[outer], leaf_size, 2 * node_id + 1)


class TreeSearch:
    """Top-k search of one tree. `ids` and `scores` hold each query's results, best first; -inf marks an empty slot.

    Each query searches the near subtree first. It visits the far subtree only if `relaxation` times its distance to
    the splitting sphere is at most the distance to its current k-th nearest neighbor.

    An id with multiple vectors appears once, with its highest score.
    """

    def __init__(
        self,
        tree: Mapping[int, Node],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._norms = _norms(queries)
        self._directions = _directions(queries)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0
        self._visit(1, np.arange(len(queries)), at_home=True)

    def _visit(self, node_id: int, query_indices: np.ndarray, at_home: bool) -> None:
        """Search a subtree. `at_home` is true on the initial descent. When backtracking, child order matters little,
        so queries visit each child in a single batch."""
        node = self._tree[node_id]
        if not len(query_indices):
            return
        if node.radius is None:
            self._scan(node, query_indices)
            return
        margin = (
            _chord_distance(
                self._directions[query_indices] @ _directions(node.vectors)[0]
            )
            - node.radius
        )
        children = ((2 * node_id, margin < 0), (2 * node_id + 1, margin >= 0))
        for child, is_near in children if at_home else ():
            self._visit(child, query_indices[is_near], at_home=True)
        for child, is_near in children:
            in_range = self._relaxation * (
                np.abs(margin) - _CHORD_TOLERANCE
            ) <= _chord_distance(self.scores[query_indices, -1])
            self._visit(
                child,
                query_indices[in_range & ~is_near if at_home else in_range | is_near],
                at_home=False,
            )

    def _scan(self, leaf: Node, query_indices: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then rescore candidates pairwise so equal vectors tie exactly."""
        k = self.scores.shape[1]
        norms = _norms(leaf.vectors)
        approx_scores = self._directions[query_indices] @ leaf.vectors.T / norms
        self.n_compared += approx_scores.size
        is_different_id = self._query_ids[query_indices, None] != leaf.ids
        is_candidate = is_different_id & (
            approx_scores >= self.scores[query_indices, -1:] - _COSINE_TOLERANCE
        )
        query_indices = query_indices[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]
        exact_scores = np.full(is_candidate.shape, -np.inf)
        pairs = np.array(np.nonzero(is_candidate))
        for rows, columns in np.array_split(
            pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1
        ):
            dot_products = (
                self._queries[query_indices[rows]] * leaf.vectors[columns]
            ).sum(axis=1)
            exact_scores[rows, columns] = dot_products / (
                self._norms[query_indices[rows]] * norms[columns]
            )
        scores = np.hstack([self.scores[query_indices], exact_scores])
        ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(leaf.ids, exact_scores.shape)]
        )
        id_order = np.lexsort((-scores, ids))
        scores = np.take_along_axis(scores, id_order, 1)
        ids = np.take_along_axis(ids, id_order, 1)
        scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
        top_k = np.argsort(-scores, kind="stable")[:, :k]
        self.scores[query_indices], self.ids[query_indices] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
