"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pandas as pd


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    start_mask = np.ones(len(keys[0]), bool)
    start_mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return start_mask


def group_offsets(start_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of group starts to start offsets, followed by the total length."""
    return np.append(np.flatnonzero(start_mask), len(start_mask))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    return pd.Index(values).duplicated(keep=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in ``values`` (uint32) of each sliding window's leftmost minimum."""
    packed = values.astype(np.uint64)
    packed <<= 32
    packed |= np.arange(len(values), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed = np.minimum(packed[:-step], packed[step:])
        current_size += step
    return packed.astype(np.uint32)
