"""Multikey quicksort (Bentley and Sedgewick, 1997) for byte strings stored in a single buffer."""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import group_offsets, offsets_to_row_indices, is_group_start
from quayside.llm.text import uint64_view

# Each digit packs seven data bytes. Its lowest byte stores how many of them belong to the string.
_DIGIT_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(8)], np.uint64
)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the strings and their longest common prefix (LCP) array.

    The LCP array holds the number of leading bytes each sorted string shares with its predecessor.
    Each pass partitions all unsorted groups at once by whether the next digit is less than, equal
    to or greater than a random pivot's. Only the equal partition advances to the next digit.
    """
    view = uint64_view(data, ">")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    active, group, depth = order.copy(), lcp.copy(), lcp.copy()
    while len(active):
        is_first = is_group_start(group)
        lcp[active[~is_first]] = depth[~is_first]
        offsets = group_offsets(is_first)
        group = offsets_to_row_indices(offsets)

        string_ids = order[active]
        num_bytes = np.minimum(lengths[string_ids] - depth, _DIGIT_BYTES)
        digits = view[starts[string_ids] + depth] & _HIGH_BYTE_MASKS[
            num_bytes
        ] | num_bytes.astype(np.uint64)
        pivots = digits[rng.integers(offsets[:-1], offsets[1:])][group]
        group = 3 * group + (digits >= pivots) + (digits > pivots)
        permutation = np.argsort(group, kind="stable")
        order[active], group, num_bytes = (
            string_ids[permutation],
            group[permutation],
            num_bytes[permutation],
        )

        is_equal = group % 3 == 1
        is_unsorted = (np.bincount(group)[group] > 1) & ~(
            is_equal & (num_bytes < _DIGIT_BYTES)
        )
        depth = depth + _DIGIT_BYTES * is_equal
        active, group, depth = (
            active[is_unsorted],
            group[is_unsorted],
            depth[is_unsorted],
        )

    # The LCP values only count whole digits so far, so extend them byte by byte.
    active = np.arange(1, len(order))
    while len(active):
        active = active[
            lcp[active] < np.minimum(lengths[order[active - 1]], lengths[order[active]])
        ]
        previous, current = (
            data[starts[order[active - lag]] + lcp[active]] for lag in (1, 0)
        )
        active = active[previous == current]
        lcp[active] += 1
    return order, lcp
