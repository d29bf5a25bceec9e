"""Exact Jaccard self-join on word shingles that groups near-duplicate documents.

1. Documents with identical shingle sets are linked up front and deduplicated to one representative.
2. Matching sets have similar sizes and share one of their rarest shingles (length and prefix filtering). Documents are
   therefore partitioned into tiles, keyed by size band and by the smallest document id with such a shingle.
3. Within a tile, popcounts of hashed bitmap signatures give an upper bound on each overlap. Text is fetched only for
   documents in a candidate pair, which is verified by an exact intersection of sorted arrays. A tile emits only the
   spanning edges needed to connect its members, never all pairs.
4. A tile too large for one task is first split into random blocks, which connects a large near-duplicate cluster at
   linear cost. Only members outside its largest component are then compared with all the others, block by block.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ledgerloom.llm.batches import lengths_to_offsets, rebatch_by_group
from ledgerloom.llm.components import connected_components, relabel
from ledgerloom.llm.corpus import (
    ROW_KEY_TYPE,
    restore_columns,
    text_bytes,
    to_working_rows,
)
from ledgerloom.llm.shingles import (
    NARROW,
    SimilarityConfig,
    build_bitmap,
    find_candidate_pairs,
    find_spanning_edges,
)
from ledgerloom.llm.sparse_join import join_matching_deduplicated, sparse_anti_join
from ledgerloom.llm.workspace import Workspace, materialize_for_application, workspace

DEFAULT_SIMILARITY = SimilarityConfig()

# Common shingles are broadcast at 16 bytes each. This limit affects only tile size, not the result.
_MAX_COMMON_SHINGLES = 500_000
_MIN_COMMON_COUNT = 8
_MAX_GROUP_ID = 2**63 - 1
_MEMBER_COLUMNS = ("doc_id", "size", "reach", "host")


def _find_common_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most common shingles in ascending order and their counts, ignoring singletons within a batch."""

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                similarity.shingles(text) for text in batch["text"].to_pylist()
            ]
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "n": counts[counts > 1]}
            )

    repeats = texts.select("text").mapInArrow(count_repeats, "shingle long, n long")
    totals = (
        repeats.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _MIN_COMMON_COUNT)
    )
    common = (
        totals.orderBy(desc("n"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return np.append(common["shingle"].to_numpy(), np.iinfo(np.int64).max), np.append(
        common["n"].to_numpy(), 0
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the `size`, `digest`, `bitmap` and `prefix` (rarest shingles, in order) of each document's shingle set."""
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, similarity)
    )

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        common, counts = common_broadcast.value
        indices = np.searchsorted(common, shingles)
        rarest_first = np.argsort(
            np.where(common[indices] == shingles, counts[indices], 0), kind="stable"
        )
        return shingles[rarest_first[: similarity.prefix_length(len(shingles))]]

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                similarity.shingles(text) for text in batch["text"].to_pylist()
            ]
            prefixes = [get_prefix(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                    "bitmap": [
                        build_bitmap(shingles, NARROW) for shingles in shingle_sets
                    ],
                    "n_prefix": list(map(len, prefixes)),
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(list(map(len, prefixes))),
                        np.concatenate(prefixes),
                    ),
                }
            )

    columns = "doc_id long, size long, digest binary, bitmap binary, n_prefix long, prefix array<long>"
    return texts.mapInArrow(compute_batch_signatures, f"key {ROW_KEY_TYPE}, {columns}")


def _iter_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[dict[str, np.ndarray]]]]:
    """Yield batches of complete blocks, with each block as a dict of column arrays. `row` indexes into the batch."""
    for batch, boundaries in rebatch_by_group(batches, "block"):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
            if name != "key"
        }
        columns["row"] = np.arange(batch.num_rows)
        yield batch, [
            {name: values[start:end] for name, values in columns.items()}
            for start, end in pairwise(boundaries)
        ]


class _TileJoin:
    """Tiled similarity self-join over the `key`, `doc_id` and `text` columns of the documents."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
        space: Workspace,
    ):
        self.texts = texts
        self.similarity = similarity
        self.block_size = block_size
        self.space = space
        self.signatures = space.store(_compute_signatures(texts, similarity))
        self.linkable = self.signatures.filter("size > 0 AND doc_id IS NOT NULL")
        representative = F.min(
            struct("doc_id", "key", "size", "n_prefix", "bitmap")
        ).alias("first")
        self.sets = space.store(
            self.linkable.groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )

    def components(self) -> DataFrame:
        """Return the `component` of every `node` (document) that is connected to one with a smaller id."""
        store = self.space.store
        representatives = self.sets.select("digest", col("doc_id").alias("other_id"))
        exact_edges = self.linkable.join(representatives, "digest").select(
            "doc_id", "other_id"
        )

        members = store(self._tile_members())
        min_host_size = F.min(when(col("host"), col("size"))).alias("smallest")
        any_shared = bool_or("is_shared").alias("any_shared")
        tiles = members.groupBy("tile").agg(
            count("*").alias("n_members"), min_host_size, any_shared
        )
        tiles = store(
            tiles.filter("n_members > 1 AND smallest IS NOT NULL AND any_shared")
        )
        can_meet_threshold = self.similarity.is_enough(
            col("reach"), col("size") + col("smallest")
        )
        members = members.join(tiles, "tile").filter(can_meet_threshold)

        edges = store(self._links(self._random_blocks(members)))
        components = connected_components(exact_edges.unionByName(edges), self.space)
        is_oversized = col("n_members") > self.block_size
        if tiles.filter(is_oversized).isEmpty():
            return components
        missed_edges = self._links(
            self._outsider_blocks(members.filter(is_oversized), components)
        )
        component_edges = relabel(
            relabel(missed_edges, "doc_id", components), "other_id", components
        )
        merged = connected_components(component_edges, self.space)
        return relabel(components, "component", merged).unionByName(merged)

    def _tile_members(self) -> DataFrame:
        """Assign each distinct shingle set to the tiles that may contain a match.

        Keying a tile by a shingle's `leader` (the smallest id with it in its prefix), rather than by the shingle,
        merges the many tiles that near duplicates would share. `reach` counts a set's shingles from the first one that
        maps to the tile. A set has `host` set in its own size band, and is replicated to the band below to match
        smaller sets.

        Of two matching sets, one has the prefix that ends earlier, and every shingle that prefix shares with the other
        set is in the other's prefix. That set therefore satisfies `is_shared`: few enough of its shingles appear in no
        other prefix. A tile without such a member, e.g. unrelated documents with one line in common, has no edges.
        """
        exploded = self.linkable.select(
            "doc_id", "size", posexplode("prefix").alias("place", "shingle")
        )
        postings = exploded.selectExpr("shingle", "doc_id", "size - place AS reach")
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("leader"), count("*").alias("n")
        )
        leaders = self.space.store(shingle_stats.filter("n > 1").drop("n"))
        by_leader = postings.join(leaders, "shingle").groupBy("doc_id", "leader")
        members = by_leader.agg(
            F.max("reach").alias("reach"), count("*").alias("n_led")
        ).join(self.sets, "doc_id")

        size = col("size")
        covers = self.similarity.covers
        n_unshared = col("n_prefix") - F.sum("n_led").over(Window.partitionBy("doc_id"))
        members = members.withColumn(
            "is_shared", covers(size - n_unshared, size)
        ).filter(covers(col("reach"), size))
        own_band = floor(log(size) / (math.log(100 / self.similarity.percent) + 1e-6))
        banded = members.withColumn("band", explode(array(own_band, own_band - 1)))
        return banded.withColumn("host", col("band") == own_band).select(
            xxhash64("leader", "band").alias("tile"), *_MEMBER_COLUMNS, "is_shared"
        )

    def _n_blocks(self, count_col: str) -> Column:
        return ceil(col(count_col) / self.block_size)

    def _dealt(self, count_col: str, salt: Column) -> Column:
        return pmod(xxhash64("doc_id", "tile", salt), self._n_blocks(count_col))

    def _random_blocks(self, members: DataFrame) -> DataFrame:
        """Assign a small tile to one block, and hash-partition a large one with two salts so its blocks overlap."""
        salts = sequence(lit(1), least(self._n_blocks("n_members"), lit(2)))
        return members.withColumn("deal", explode(salts)).select(
            xxhash64("tile", "deal", self._dealt("n_members", col("deal"))).alias(
                "block"
            ),
            col("doc_id").alias("component"),
            lit(True).alias("left"),
            lit(True).alias("right"),
            *_MEMBER_COLUMNS,
        )

    def _outsider_blocks(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build blocks that pair each member outside its tile's largest component with every other tile member."""
        labelled = members.select(
            "tile", col("doc_id").alias("component"), *_MEMBER_COLUMNS
        )
        labelled = self.space.store(relabel(labelled, "component", components))
        tiles = (
            labelled.groupBy("tile", "component")
            .count()
            .groupBy("tile")
            .agg(
                F.max(struct("count", "component"))["component"].alias("largest"),
                F.sum("count").alias("n_members"),
                (F.sum("count") - F.max("count")).alias("n_outsiders"),
            )
        )
        with_stats = labelled.join(
            self.space.store(tiles.filter("n_outsiders > 0")), "tile"
        )
        is_outside_largest = col("component") != col("largest")

        def build_join_side(
            df: DataFrame, is_left: bool, own_count_col: str, opposite_count_col: str
        ) -> DataFrame:
            own_block = self._dealt(own_count_col, lit(is_left))
            opposite_block = col("opposite")
            return df.withColumn(
                "opposite",
                explode(sequence(lit(0), self._n_blocks(opposite_count_col) - 1)),
            ).select(
                xxhash64(
                    "tile",
                    *(
                        (own_block, opposite_block)
                        if is_left
                        else (opposite_block, own_block)
                    ),
                ).alias("block"),
                when(is_outside_largest, col("component"))
                .otherwise(_MAX_GROUP_ID)
                .alias("component"),
                lit(is_left).alias("left"),
                lit(not is_left).alias("right"),
                *_MEMBER_COLUMNS,
            )

        left_side = build_join_side(
            with_stats.filter(is_outside_largest), True, "n_outsiders", "n_members"
        )
        return left_side.unionByName(
            build_join_side(with_stats, False, "n_members", "n_outsiders")
        )

    def _links(self, blocks: DataFrame) -> DataFrame:
        """Filter each block by signature, fetch the candidates' texts, and return the verified edges."""
        similarity = self.similarity

        def filter_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, tiles in _iter_block_batches(batches):
                candidate_indices = [
                    tile["row"][np.union1d(*find_candidate_pairs(tile, similarity))]
                    for tile in tiles
                ]
                yield batch.take(np.concatenate(candidate_indices))

        def verify_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tiles in _iter_block_batches(batches):
                if edges := [
                    edge
                    for tile in tiles
                    for edge in find_spanning_edges(tile, similarity)
                ]:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*edges))), ["doc_id", "other_id"]
                    )

        def partition_by_block(df: DataFrame) -> DataFrame:
            return df.repartition("block").sortWithinPartitions(
                "block", "doc_id", "left"
            )

        with_bitmaps = blocks.join(
            self.sets.select("doc_id", "size", "key", "bitmap"), ["doc_id", "size"]
        )
        candidates = self.space.store(
            partition_by_block(with_bitmaps)
            .mapInArrow(filter_candidates, with_bitmaps.schema)
            .drop("bitmap")
        )
        with_texts = join_matching_deduplicated(
            self.texts.select("key", "text"), candidates, "key"
        ).drop("key")
        return partition_by_block(with_texts).mapInArrow(
            verify_candidates, "doc_id long, other_id long"
        )


def _assign_duplicate_groups(
    rows: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = rows.select(
        "key", col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    with workspace(rows.sparkSession) as space:
        tile_join = _TileJoin(texts, similarity, block_size, space)
        singletons = tile_join.signatures.selectExpr(
            "key", "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        return materialize_for_application(
            relabel(singletons, "component_id", tile_join.components())
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_size: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Matching is case-insensitive for ASCII letters. There are no false negatives, and shingles are identified by 64-bit
    fingerprints. `block_size`, the number of documents a task compares at a time, affects only performance.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id also matches nothing
    and gets a null component. Rows with the same id share a component, and each produces an output row. Other columns
    are ignored.
    """
    return _assign_duplicate_groups(to_working_rows(docs), similarity, block_size).drop(
        "key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_size: int = 256,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    rows = to_working_rows(docs)
    is_representative = bool_and(col("doc_id") == col("component_id")).alias("is_first")
    by_id = (
        _assign_duplicate_groups(rows, similarity, block_size)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        is_representative, F.min("key").alias("key"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize_for_application(
        id_stats.filter("n_rows > 1 OR NOT is_first")
    )
    representative_keys = duplicate_ids.filter("is_first").select("key")
    deduplicated = sparse_anti_join(rows, duplicate_ids.select("doc_id"), "doc_id")
    if not representative_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_matching_deduplicated(rows, representative_keys, "key")
        )
    return restore_columns(deduplicated, docs)
