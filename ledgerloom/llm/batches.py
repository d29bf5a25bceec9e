"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data buffer of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array by slicing `data` at `offsets`, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by `len(keys)`. `keys` must not be empty."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key_col` so that no group spans batches, yielding each batch with its group boundaries.

    This is much cheaper than one Python call per group when groups are small. The caller must limit the group size.
    """
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            boundaries = find_run_boundaries(combined[key_col].to_numpy())
            if len(boundaries) > 2:
                yield combined.slice(0, boundaries[-2]), boundaries[:-1]
            pending = [combined.slice(boundaries[-2])]
    for combined in pending:
        yield combined, np.array([0, combined.num_rows])
