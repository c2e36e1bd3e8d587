"""NumPy and Arrow array utilities shared by the operators' tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix64(
        first.astype(np.uint64) * GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_string_array(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Wrap the buffer of ``data`` as an Arrow string or binary array, split at byte ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class KeyGroups:
    """Elements grouped by key: ``keys`` holds the distinct keys, ``of`` each element's group ID."""

    def __init__(self, keys: np.ndarray):
        self.of, self.keys = pd.factorize(keys)

    def sizes(self) -> np.ndarray:
        """Return the number of elements in each group."""
        return np.bincount(self.of, minlength=len(self.keys))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Return the exact sum of the integer ``values`` in each group."""
        totals = np.zeros(len(self.keys), np.int64)
        np.add.at(totals, self.of, values.astype(np.int64, copy=False))
        return totals

    def any(self, values: np.ndarray) -> np.ndarray:
        """Return an arbitrary value from each group."""
        group_values = np.empty(len(self.keys), values.dtype)
        group_values[self.of] = values
        return group_values


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
