"""NumPy helpers for executor-side code."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that fits all values."""
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def build_struct_list_array(
    parent_indices: np.ndarray, n_lists: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group records into one Arrow list of structs per parent. Records must be sorted by ``parent_indices``."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
