"""Pack documents into training sequences using first-fit decreasing within small random groups.

A document longer than a sequence is split into full sequences and one remainder; no other document is split. Groups are
assigned by hash, which spreads sources and duplicates evenly and makes the sequences reproducible on any cluster.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import (
    to_binary_array,
    get_offsets_and_bytes,
    lengths_to_offsets,
    rebatch_by_group,
)
from ledgerloom.llm.corpus import text_bytes, to_working_rows
from ledgerloom.llm.sparse_join import join_matching_deduplicated, sparse_anti_join
from ledgerloom.llm.tokenizer import ID_TYPE, BatchTokenizer
from ledgerloom.llm.workspace import materialize_for_application
from ledgerloom.session import task_slots

_PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Per-row overhead added to the text size, so that a group of empty documents is also bounded.
_ROW_BYTES = 64
_BUNDLES_PER_GROUP = 16
_GROUPS_PER_TASK = 32


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset within it, placing items longest first into the first bin that fits.

    Remaining capacities are stored in the leaves of a max tournament tree, so finding and updating a bin take
    logarithmic time. Items of equal length keep their order.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    capacity_tree = [capacity] * (2 * n_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        node = 1
        while node < n_leaves:
            node = 2 * node + (capacity_tree[2 * node] < lengths[item])
        bins[item], offsets[item] = node - n_leaves, capacity - capacity_tree[node]
        capacity_tree[node] -= lengths[item]
        while node := node // 2:
            capacity_tree[node] = max(
                capacity_tree[2 * node], capacity_tree[2 * node + 1]
            )
    return bins, offsets


def _pack_group(docs: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    byte_offsets, data = get_offsets_and_bytes(docs["ids"])
    doc_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(docs.num_rows), n_pieces)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths.tolist(), capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": (docs["group"][0].as_py() << 32) + np.array(bins, np.int64),
            "offset": np.array(offsets, np.int64),
            "ids": to_binary_array(lengths_to_offsets(lengths), data.view(ID_TYPE)),
        }
    )


def _split_duplicates_into_bundles(hot_keys: DataFrame, group_bytes: int) -> DataFrame:
    """Split each hot key's `n_rows` duplicates into numbered bundles of `n_copies`, in parallel across tasks."""
    n_slots = task_slots(hot_keys.sparkSession)
    last_bundle = col("n_bundles") - 1
    sized = hot_keys.withColumn(
        "n_bundles",
        least("n_rows", ceil(_BUNDLES_PER_GROUP * hot_keys.n_bytes / group_bytes)),
    )
    slots = sized.withColumn(
        "slot", explode(sequence(lit(0), least(last_bundle, lit(n_slots - 1))))
    )
    bundle_ids = explode(sequence("slot", last_bundle, lit(n_slots)))
    bundles = slots.repartition(n_slots, "key", "slot").withColumn("bundle", bundle_ids)
    return bundles.selectExpr(
        "doc_id", "text", "bundle", "(n_rows + bundle) DIV n_bundles AS n_copies"
    )


def partition_into_groups(
    docs: DataFrame, group_bytes: int, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id` and UTF-8 `text`, partitioned by a random `group` of about `group_bytes`.

    The partition count scales with the data. Duplicate rows hash to the same group, so those that would overflow it are
    counted, shuffled as salted bundles to different groups, and exploded back into rows afterwards.
    """
    rows = to_working_rows(docs).select("key", "doc_id", text_bytes().alias("text"))
    n_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("n_bytes")
    totals = rows.groupBy("key").agg(count("*").alias("n_rows"), n_bytes)
    is_hot_key = (col("n_rows") > 1) & (col("n_bytes") > group_bytes)
    total_bytes, has_hot_keys = totals.agg(
        F.sum("n_bytes"), bool_or(is_hot_key)
    ).first()
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    n_tasks = max(
        min(n_groups, task_slots(docs.sparkSession)), n_groups // _GROUPS_PER_TASK
    )

    def hash_partition(texts: DataFrame, *salt_cols: str) -> DataFrame:
        group = pmod(xxhash64(lit(seed), "doc_id", "text", *salt_cols), lit(n_groups))
        return texts.withColumn("group", group).repartitionById(
            n_tasks, (col("group") % n_tasks).cast("int")
        )

    if not has_hot_keys:
        return hash_partition(rows.drop("key"))
    hot_keys = materialize_for_application(totals.filter(is_hot_key))
    bundles = _split_duplicates_into_bundles(
        join_matching_deduplicated(rows, hot_keys, "key"), group_bytes
    )
    bundled = (
        sparse_anti_join(rows, hot_keys, "key")
        .drop("key")
        .unionByName(bundles, allowMissingColumns=True)
    )
    copy_number = explode_outer(sequence(lit(1), "n_copies"))
    return (
        hash_partition(bundled, "bundle")
        .withColumn("copy", copy_number)
        .select("doc_id", "text", "group")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack its pieces into sequences.

    Returns one row per piece: `doc_id`; `start`, its token offset within the document; `length`; `doc_tokens`;
    `sequence_id`, unique but not consecutive; `offset` within that sequence, contiguous from 0; and `ids`, as
    little-endian unsigned 32-bit integers. A group holds about `group_bytes` of text, and the texts are shuffled once.

    A null or empty text encodes to just `end_id`. Every row is packed, even if its id is null or duplicated. Columns
    other than `doc_id` and `text` are ignored, and empty input produces no pieces.
    """
    tokenizer = BatchTokenizer(docs.sparkSession, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, ids = tokenizer.encode(batch["text"])
        ids_with_eos = to_binary_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )
        return batch.select(["doc_id", "group"]).append_column("ids", ids_with_eos)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(map(encode, batches), "group"):
            for start, end in pairwise(boundaries):
                yield _pack_group(batch.slice(start, end - start), sequence_length)

    grouped = partition_into_groups(docs, group_bytes, seed).sortWithinPartitions(
        "group", "doc_id", "text"
    )
    return grouped.mapInArrow(
        pack,
        f"doc_id {grouped.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces from `pack_documents` into rows of `sequence_id`, `doc_ids`, `offsets`, `n_tokens` and `ids`.

    A sequence is padded to `sequence_length`, unless its token count is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(sequence_length)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        "n_tokens",
        rpad(
            ids, padded_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )
