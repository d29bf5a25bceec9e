"""Nearest-neighbor search by cosine similarity, using one vantage-point tree per shard.

Vectors are hash-partitioned on both id and embedding, so many rows sharing either one do not cause skew. Each task
searches one shard for one block of queries, and the top-k results from all shards are merged per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.vantage_tree import Node, TreeSearch, build_tree, rescale_vectors
from ledgerloom.llm.workspace import materialize_for_application

_NODE_COLUMNS = (
    "dimensions int, shard long, node long, radius double, ids binary, vectors binary"
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, nonzero embedding, deduplicated on both columns."""
    values = col("embedding").cast("array<double>")
    is_finite = forall(
        values,
        lambda value: value.isNotNull() & ~isnan(value) & (F.abs(value) < math.inf),
    )
    is_valid = is_finite & exists(values, lambda value: value != 0)
    with_id_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).where("vec_id IS NOT NULL")
    valid_df = with_id_df.where(is_valid).withColumn("dimensions", size("embedding"))
    if with_id_df.groupBy("vec_id").count().where("count > 1").isEmpty():
        return valid_df
    return valid_df.distinct()


def _dealt(n_groups: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_groups))


def _explode_group_ids(n_groups: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_groups - 1).cast("long")))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's ids and its matrix of rescaled vectors, sorted by id with the vector as a tiebreaker."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    order = np.lexsort((*vectors.T, ids))
    return ids[order], rescale_vectors(vectors[order])


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 18, leaf_size: int = 64
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`. It has one row per tree node and can be saved like any table.

    Each shard holds about `shard_values` vector components. Rows with a null id are dropped, as are vectors that are
    null, empty, zero or have a null or non-finite component. Every distinct vector of an id is indexed. Other columns
    are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    schema = to_arrow_schema(StructType.fromDDL(_NODE_COLUMNS))
    n_shards = math.ceil(
        (valid_df.agg(F.sum("dimensions")).first()[0] or 1) / shard_values
    )

    def build_shard_tree(key: tuple, table: pa.Table) -> pa.Table:
        nodes = [
            (
                key[0].as_py(),
                key[1].as_py(),
                node_id,
                node.radius,
                node.ids.tobytes(),
                node.vectors.tobytes(),
            )
            for node_id, node in build_tree(*_as_matrix(table), leaf_size)
        ]
        return pa.table(list(map(list, zip(*nodes))), schema)

    shards = valid_df.withColumn("shard", _dealt(n_shards)).groupBy(
        "dimensions", "shard"
    )
    return materialize_for_application(
        shards.applyInArrow(build_shard_tree, _NODE_COLUMNS)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.0,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's `k` nearest neighbors: `query_id`, 1-based `rank`, `vec_id` and cosine similarity `score`.

    The search is exact when `relaxation` is 1. Larger values prune more and may miss a neighbor, but only if its
    distance exceeds that of the k-th result divided by `relaxation`. Ties go to the smaller id.

    Queries have `vec_id` and `embedding` columns and are filtered the same way as indexed rows. A query never matches
    its own id or a vector of a different dimension, and returns fewer than `k` rows if there are too few candidates.

    If an id has multiple vectors, all are used, both as queries and as candidates. A pair of ids is scored by its
    most similar pair of vectors, so each `query_id` gets a single ranking of `k` distinct ids.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation must be at least 1")
    valid_queries = _filter_valid_vectors(queries)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = math.ceil((valid_queries.count() or 1) / block_size)

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not nodes.num_rows or not query_block.num_rows:
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        query_ids, vectors = _as_matrix(query_block)
        tree = {
            row["node"]: Node(
                row["radius"],
                np.frombuffer(row["ids"], np.int64),
                np.frombuffer(row["vectors"], np.float64).reshape(
                    -1, row["dimensions"]
                ),
            )
            for row in nodes.to_pylist()
        }
        results = TreeSearch(tree, query_ids, vectors, k, relaxation)
        hits = np.nonzero(np.isfinite(results.scores))
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": results.ids[hits],
                "score": results.scores[hits],
            }
        )

    group_keys = ("dimensions", "shard", "block")
    trees = index.withColumn("block", _explode_group_ids(n_blocks)).groupBy(*group_keys)
    blocks = (
        valid_queries.withColumn("block", _dealt(n_blocks))
        .withColumn("shard", _explode_group_ids(n_shards))
        .groupBy(*group_keys)
    )
    candidates = trees.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    max_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
