"""Approximate nearest neighbour search that scales roughly linearly with table size.

Points are sorted along a Z-order curve, which mostly preserves locality, and split into bounded-size blocks that are
searched by brute force. Any single curve separates some neighbours, so the search is repeated on randomly rotated and
shifted curves until the result converges. The search is exact for a table that fits in one block.

Distances are kept squared until the final step.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    explode,
    floor,
    lit,
    pandas_udf,
    sqrt,
)

from ledgerloom.operators.ordering import with_position
from ledgerloom.operators.summaries import rank_by
from ledgerloom.sources.storage import materialize

BLOCK_ROWS = 512
CURVES_PER_PASS = 8

# The search has converged once a pass replaces at most this fraction of the neighbours.
TOLERANCE = 0.02

_CURVE_BITS = 48


def nearest_neighbours(
    points_df: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours of each point by Euclidean distance, excluding the point itself.

    `points_df` must have a unique integer `id` and a `vector` of doubles, and is read several times. The result has
    `id`, `neighbour_id`, `distance`, `neighbour_rank`, and the first `curve` that found the pair. The fraction of true
    neighbours missed is on the order of `tolerance`. Ties in distance are broken arbitrarily but deterministically.
    """
    if block_rows < 2 * (k + 1):
        raise ValueError(
            "block_rows must be at least 2 × (k + 1), so that every block holds k neighbours"
        )
    n_points, min_value, max_value = points_df.agg(
        F.count("*"), F.min(array_min("vector")), F.max(array_max("vector"))
    ).first()
    n_blocks = math.ceil(n_points / block_rows)
    if n_blocks <= 1:
        return _with_euclidean_distance(
            _keep_k_nearest(
                _search_blocks(
                    points_df.withColumns({"curve": lit(0), "block": lit(0)}), k
                ),
                k,
            )
        )

    neighbours_df = None
    for first_curve in count(0, CURVES_PER_PASS):
        curves = range(first_curve, first_curve + CURVES_PER_PASS)
        candidates_df = _search_blocks(
            _assign_blocks(
                points_df, curves, _z_order(min_value, max_value), n_points, n_blocks
            ),
            k,
        )
        neighbours_df = materialize(
            _keep_k_nearest(
                (
                    candidates_df
                    if neighbours_df is None
                    else candidates_df.unionByName(neighbours_df.drop("neighbour_rank"))
                ),
                k,
            )
        )
        if (
            neighbours_df.agg(avg((col("curve") >= first_curve).cast("int"))).first()[0]
            <= tolerance
        ):
            return _with_euclidean_distance(neighbours_df)


def _with_euclidean_distance(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumn("distance", sqrt("distance"))


def _keep_k_nearest(pairs_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = (
        pairs_df.repartition("id")
        .groupBy("id", "neighbour_id", "distance")
        .agg(F.min("curve").alias("curve"))
    )
    ranked_df = deduplicated_df.withColumn(
        "neighbour_rank", rank_by("distance", "curve", "neighbour_id", within=["id"])
    )
    return ranked_df.where(col("neighbour_rank") <= k)


def _assign_blocks(
    points_df: DataFrame,
    curves: Sequence[int],
    sort_key: Column,
    n_points: int,
    n_blocks: int,
) -> DataFrame:
    """Replicate each point once per `curve` and assign its `block` along that curve."""
    exploded_df = points_df.select(
        "id", "vector", explode(lit(list(curves))).alias("curve")
    )
    ordered_df = with_position(
        materialize(exploded_df.withColumn("z", sort_key)),
        ["curve", "z", "id"],
        "position",
    )
    return ordered_df.withColumn(
        "block", floor((col("position") - 1) % n_points * (n_blocks / n_points))
    )


def _z_order(min_value: float, max_value: float) -> Column:
    """Build a Z-order sort key by interleaving coordinate bits after a random rotation and shift seeded by `curve`."""

    @pandas_udf("binary")
    def interleave(vectors: pd.Series, curves: pd.Series) -> pd.Series:
        normalized = (
            np.nan_to_num(
                (np.stack(vectors) - min_value) / (max_value - min_value or 1.0)
            )
            - 0.5
        )
        n_dims = normalized.shape[1]
        for curve in curves.unique():
            rng = np.random.default_rng(curve)
            mask = (curves == curve).to_numpy()
            rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims))).Q / (
                2 * math.sqrt(n_dims)
            )
            normalized[mask] = np.einsum(
                "pa,ab->pb", normalized[mask], rotation
            ) + rng.uniform(0.25, 0.75, n_dims)
        quantized = (normalized * (2**_CURVE_BITS - 1)).astype(np.int64)
        bits = np.hstack(
            [
                (quantized >> bit & 1).astype(bool)
                for bit in reversed(range(_CURVE_BITS))
            ]
        )
        return pd.Series([key.tobytes() for key in np.packbits(bits, axis=1)])

    return interleave("vector", "curve")


def _search_blocks(points_df: DataFrame, k: int) -> DataFrame:
    """Find each point's `k` nearest neighbours within the same `curve` and `block`."""

    def search_block(group_key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("id")
        ids = block_pdf["id"].to_numpy()
        squared_distances = np.diag(np.full(len(ids), np.inf))
        for coordinates in np.stack(block_pdf["vector"], axis=1):
            squared_distances += (coordinates[:, None] - coordinates) ** 2
        nearest_indices = np.argpartition(
            squared_distances, min(k, len(ids)) - 1, axis=1
        )[:, :k]
        distance = np.take_along_axis(
            squared_distances, nearest_indices, axis=1
        ).ravel()
        pairs = {
            "id": ids.repeat(nearest_indices.shape[1]),
            "neighbour_id": ids[nearest_indices].ravel(),
            "distance": distance,
        }
        return pd.DataFrame(pairs).assign(curve=group_key[0])[np.isfinite(distance)]

    blocks = points_df.select("curve", "block", "id", "vector").groupBy(
        "curve", "block"
    )
    return blocks.applyInPandas(
        search_block, "id bigint, neighbour_id bigint, distance double, curve int"
    )
