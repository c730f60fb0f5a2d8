"""Utilities for working with ragged Arrow arrays as flat NumPy buffers.

A ragged array is stored as flat values plus *offsets*: run ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each flat element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each flat element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw bytes of one run."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def split_byte_runs(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split byte runs before each byte selected by ``starts``; return the parts and per-run offsets."""
    split_points = np.zeros(len(data) + 1, bool)
    split_points[:-1][starts] = split_points[offsets] = True
    split_points = np.flatnonzero(split_points)
    return binary_array(data, split_points), np.searchsorted(split_points, offsets)


def concatenate_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of binary values into a single value."""
    data, byte_offsets = flatten_bytes(values)
    return binary_array(data, byte_offsets[offsets])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert numeric lists to a float64 matrix, zero-padded to the longest list or ``width`` if larger."""
    values, offsets = flatten_lists(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one SplitMix64 step."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def splitmix64_at(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices`` in the SplitMix64 streams initialized with ``seeds``."""
    return splitmix64(seeds + indices.astype(np.uint64) * _GOLDEN_GAMMA)
