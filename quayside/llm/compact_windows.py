"""Compact windows (Feng and Deng, 2021; Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, a token's subtree spans the range in which that
token has the smallest hash. All subsequences of the range that contain the token share the same
min-hash, so a single window (left, centre, right) represents them all. Only subtrees of at least
``width`` tokens are needed, and a text of n tokens has about 2n / width of them.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import (
    splitmix64,
    concat_ranges,
    sliding_argmin,
    is_group_start,
)


def compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and first, centre and last position of each window over uint32 hashes.

    On ties, the leftmost hash is the ancestor. Subtrees of at least ``width`` tokens form the top
    of the tree, and their roots are the minima of the sliding windows of exactly ``width`` tokens,
    so the tree is built over those minima only.
    """
    minima = sliding_argmin(hashes, width)
    is_root = is_group_start(minima)
    is_root[bounds[bounds < len(minima)]] = True
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    cross_boundary_starts = concat_ranges(bounds[1:] - tail_lengths, tail_lengths)
    is_root[cross_boundary_starts[cross_boundary_starts < len(minima)]] = False

    centres = minima[is_root].astype(np.int64)
    text_idx = np.repeat(
        np.arange(len(bounds) - 1), np.diff(centres.searchsorted(bounds))
    )
    # Place a sentinel smaller than any hash before, between and after the texts.
    indices = np.arange(len(centres)) + text_idx + 1
    keys = np.full(len(centres) + len(bounds), -1, np.int64)
    keys[indices] = hashes[centres].astype(np.int64) << 31 | centres
    left, right = (
        keys[_nearest_smaller_indices(keys, indices, step)] for step in (-1, 1)
    )
    first = np.where(left < 0, bounds[text_idx], (left & 0x7FFFFFFF) + 1)
    last = np.where(right < 0, bounds[text_idx + 1], right & 0x7FFFFFFF) - 1
    return text_idx, first, centres, last


def signature_groups(
    tokens: np.ndarray, bounds: np.ndarray, width: int, hash_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group subsequences by signature and return (text index, signature, first, last position).

    Windows from the hash functions given by ``hash_seeds`` are joined where they share a
    subsequence of ``width`` tokens. Its signature combines its two outermost min-hash tokens, the
    most selective pair. If they are within ``width // 6`` of each other, the token at that distance
    replaces the second, so that a common phrase alone cannot cause a match.
    """
    trees = []
    for factor in splitmix64(hash_seeds.astype(np.uint64) + 1) | 1:
        windows = compact_windows(
            (tokens * factor >> 32).astype(np.uint32), bounds, width
        )
        _, first, centre, _ = windows
        trees.append((np.maximum(first, centre - width + 1), np.array(windows)))

    # Each tree's windows partition the subsequence start positions, so a merge join is enough.
    starts = np.sort(np.concatenate([keys for keys, _ in trees]))
    joined = [
        windows.take(keys.searchsorted(starts, "right") - 1, axis=1)
        for keys, windows in trees
    ]
    (text_idx, *_), first, centres, last = np.stack(joined, axis=1)
    left = centres.min(axis=0)
    right = np.clip(left + width // 6, centres.max(axis=0), bounds[text_idx + 1] - 1)
    signature = splitmix64(tokens[left] + factor) ^ tokens[right]

    offsets = np.flatnonzero(is_group_start(text_idx, signature))
    first = np.minimum.reduceat(first.max(axis=0), offsets)
    return (
        text_idx[offsets],
        signature[offsets],
        first,
        np.maximum.reduceat(last.min(axis=0), offsets),
    )


def _nearest_smaller_indices(
    values: np.ndarray, indices: np.ndarray, step: int
) -> np.ndarray:
    """Locate the nearest smaller value to each index in direction ``step`` by pointer jumping."""
    pointers = np.arange(len(values)) + step
    active = indices
    while len(active := active[values[pointers[active]] > values[active]]):
        pointers[active] = pointers[pointers[active]]
    return pointers[indices]
