"""Vectorised application of BPE merges to batches of words."""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np

_SLOT_BITS = 20
_LEFT_FACTOR = np.uint32(0x9E3779B1)
_RIGHT_FACTOR = np.uint32(0x85EBCA77)

# Sized so that the working arrays fit in the CPU cache.
_WORD_BATCH_SIZE = 32_768


def _hash_to_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * _LEFT_FACTOR + right * _RIGHT_FACTOR) >> (32 - _SLOT_BITS)


def build_merge_table(merges: np.ndarray) -> SimpleNamespace:
    """Build a hash table of merges from (left id, right id, merged id) rows in priority order.

    `none` is the sentinel rank for a pair with no merge. Slots with hash collisions hold `none + 1`, and their merges
    are looked up in a sorted overflow array.
    """
    left, right, merged = np.vstack([merges, merges[:1], merges[:1]]).T.copy()
    no_merge_rank = len(merges)
    slots = _hash_to_slots(left[:-2], right[:-2])
    by_slot = np.full(1 << _SLOT_BITS, no_merge_rank, merges.dtype)
    has_collision = np.bincount(slots)[slots] > 1
    by_slot[slots] = np.where(
        has_collision, no_merge_rank + 1, np.arange(no_merge_rank)
    )
    pairs = left[:-2].astype(np.int64) << 32 | right[:-2]
    collisions = np.flatnonzero(has_collision)[np.argsort(pairs[has_collision])]
    overflow = {
        "crowded_pairs": pairs[collisions],
        "crowded_ranks": np.append(collisions, no_merge_rank),
    }
    return SimpleNamespace(
        left=left,
        right=right,
        merged=merged,
        none=no_merge_rank,
        by_slot=by_slot,
        **overflow,
    )


def _lookup_ranks(
    table: SimpleNamespace, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    ranks = table.by_slot.take(_hash_to_slots(left, right))
    collisions = np.flatnonzero(ranks > table.none)
    pairs = left[collisions].astype(np.int64) << 32 | right[collisions]
    ranks[collisions] = table.crowded_ranks[np.searchsorted(table.crowded_pairs, pairs)]
    is_mismatch = (table.left.take(ranks) != left) | (table.right.take(ranks) != right)
    return np.maximum(ranks, is_mismatch * ranks.dtype.type(table.none))


def _delete_at_index(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the matrix with one entry removed from each column, at the position given by `row_indices`."""
    shift_mask = np.arange(len(matrix) - 1, dtype=np.uint8)[
        :, None
    ] >= row_indices.astype(np.uint8)
    return matrix[:-1] + (matrix[1:] - matrix[:-1]) * shift_mask


def _merge_words(
    offsets: np.ndarray, symbols: np.ndarray, table: SimpleNamespace
) -> Iterator[tuple]:
    """Merge words of equal token count as the columns of a matrix, with a parallel matrix of adjacent-pair ranks. Each
    step merges every column's lowest-ranked pair, shrinking the matrix by a row, and yields words with no merge left.
    """
    lengths = np.diff(offsets)
    initial_ranks = _lookup_ranks(table, symbols, np.roll(symbols, -1))
    initial_ranks[offsets[1:] - 1] = table.none
    word_indices, tokens = np.empty(0, np.intp), np.empty(
        (lengths.max(), 0), symbols.dtype
    )
    ranks = tokens
    for n_tokens in range(lengths.max(), 0, -1):
        new_indices = np.flatnonzero(lengths == n_tokens)
        positions = np.arange(n_tokens, dtype=np.uint32)[:, None]
        word_indices = np.concatenate([word_indices, new_indices])
        symbol_indices = offsets[new_indices] + positions
        tokens, ranks = np.hstack([tokens, symbols.take(symbol_indices)]), np.hstack(
            [ranks, initial_ranks.take(symbol_indices)]
        )
        min_rank, merge_pos = np.divmod(
            (ranks.astype(np.uint32) << 8 | positions).min(axis=0).astype(np.intp), 256
        )
        done, active = np.flatnonzero(min_rank == table.none), np.flatnonzero(
            min_rank != table.none
        )
        yield word_indices[done], tokens.take(done, axis=1).T

        word_indices, merge_pos, merged = (
            word_indices[active],
            merge_pos[active],
            table.merged.take(min_rank[active]),
        )
        tokens, ranks = (
            _delete_at_index(matrix.take(active, axis=1), merge_pos)
            for matrix in (tokens, ranks)
        )
        flat_indices = merge_pos * len(word_indices) + np.arange(len(word_indices))
        tokens.put(flat_indices, merged)
        ranks.put(
            flat_indices,
            _lookup_ranks(
                table,
                merged,
                tokens.take(flat_indices + len(word_indices), mode="wrap"),
            ),
        )
        ranks.put(
            flat_indices - len(word_indices),
            _lookup_ranks(table, tokens.take(flat_indices - len(word_indices)), merged),
        )
        ranks[-1:] = table.none


def apply_merges(
    offsets: np.ndarray, symbols: np.ndarray, table: SimpleNamespace
) -> Iterator[tuple]:
    """Apply BPE merges to words of 1 to 255 `symbols` each, lowest rank first and leftmost first on ties.

    Yields batches of word indices, each with a matrix of token ids (one row per word), until all words are processed.
    """
    for start in range(0, len(offsets) - 1, _WORD_BATCH_SIZE):
        batch_offsets = offsets[start : start + _WORD_BATCH_SIZE + 1]
        for word_indices, ids in _merge_words(
            batch_offsets - batch_offsets[0],
            symbols[batch_offsets[0] : batch_offsets[-1]],
            table,
        ):
            yield start + word_indices, ids
