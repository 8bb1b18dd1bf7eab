"""Ragged array helpers for Python tasks, using flat NumPy values and row start offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_ArrayTransform = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to flat ``dtype`` values and row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and row offsets, treating null lists as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, fill_value: int = 0
) -> np.ndarray:
    """Convert ragged rows to a right-padded matrix with at least one column."""
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max(initial=1)), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pack_ids(id_lists: list[list[int]]) -> pa.Array:
    """Pack ID lists into a binary column as 32-bit integers."""
    return to_binary(*from_lists(pa.array(id_lists, pa.list_(pa.int32()))))


def map_by_condition(
    column: pa.Array,
    condition: np.ndarray,
    if_true: _ArrayTransform,
    if_false: _ArrayTransform,
) -> pa.Array:
    """Apply ``if_true`` to matching rows and ``if_false`` to the rest, preserving row order."""
    branches = [
        (np.flatnonzero(condition), if_true),
        (np.flatnonzero(~condition), if_false),
    ]
    results = [
        transform(column.take(indices))
        for indices, transform in branches
        if len(indices)
    ]
    order = np.concatenate([indices for indices, _ in branches])
    return pa.concat_arrays(results).take(np.argsort(order, kind="stable"))
