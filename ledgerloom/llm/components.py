"""Connected components of a graph represented as an edge list."""

from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from ledgerloom.llm.workspace import Workspace


class UnionFind:
    """A disjoint-set forest in which the root of each set is its smallest member."""

    def __init__(self):
        self.parents = {}

    def find(self, node: Hashable) -> Hashable:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def unite(self, node_a: Hashable, node_b: Hashable) -> None:
        min_root, max_root = sorted((self.find(node_a), self.find(node_b)))
        if min_root != max_root:
            self.parents[max_root] = min_root


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            union_find.unite(*edge)
    if nodes := list(union_find.parents):
        yield pa.record_batch(
            {"node": nodes, "component": [union_find.find(node) for node in nodes]}
        )


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in `node_col` with their component ids, leaving unmatched nodes unchanged."""
    lookup = components.select(
        col("node").alias("_node"), col("component").alias("_component")
    )
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(node_col, coalesce("_component", node_col)).select(
        *df.columns
    )


def _resolve_roots(parents: DataFrame, scratch: Workspace) -> DataFrame:
    """Resolve every node in a forest to its root using pointer jumping."""
    while not parents.join(
        parents.select(col("node").alias("component")), "component", "left_semi"
    ).isEmpty():
        parents = scratch.store(relabel(parents, "component", parents))
    return parents


def connected_components(
    input_edges: DataFrame, scratch: Workspace, last_links: int = 20_000
) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by the component's smallest node id (its root).

    `input_edges` has two columns of 64-bit node ids. Each round hooks every node to its smallest neighbour, contracts
    the resulting trees and recurses on the contracted graph, which at least halves every two rounds. Once at most
    `last_links` edges remain, a single task resolves them. High-degree nodes are only aggregated or joined on; their
    adjacency lists are never collected.
    """
    canonical_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = scratch.store(canonical_edges.filter("high > low").distinct())
    if edges.count() <= last_links:
        return scratch.store(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )
    parents = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("component")
    )
    roots = _resolve_roots(scratch.store(parents), scratch)
    root_components = connected_components(
        relabel(relabel(edges, "high", roots), "low", roots), scratch, last_links
    )
    return scratch.store(
        relabel(roots, "component", root_components).unionByName(root_components)
    )
