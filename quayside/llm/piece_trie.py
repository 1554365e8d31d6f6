"""A double-array trie (Aoe, 1989) with prefix search vectorised over buffer offsets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A trie where node ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is node 0, and ``value`` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, mapping: Mapping[bytes, int]) -> DoubleArrayTrie:
        children: dict[bytes, set[int]] = defaultdict(set)
        for key in mapping:
            for depth, byte in enumerate(key):
                children[key[:depth]].add(byte)

        # Place high-fanout nodes first so that the many single-child nodes fill the gaps.
        bases, occupied_mask = {}, 1
        for prefix in sorted(children, key=lambda prefix: -len(children[prefix])):
            conflict_mask = 0
            for byte in children[prefix]:
                conflict_mask |= occupied_mask >> byte
            bases[prefix] = (conflict_mask ^ (conflict_mask + 1)).bit_length() - 1
            occupied_mask |= (
                sum(1 << byte for byte in children[prefix]) << bases[prefix]
            )

        def get_node_index(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        size = occupied_mask.bit_length() + 256
        trie = cls(np.zeros(size, np.int32), *np.full((2, size), -1, np.int32))
        for prefix, base in bases.items():
            trie.base[get_node_index(prefix)] = base
            trie.check[[base + byte for byte in children[prefix]]] = get_node_index(
                prefix
            )
        trie.value[[get_node_index(key) for key in mapping]] = list(mapping.values())
        return trie

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key that prefixes a ``data[start:limit]`` slice."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            next_nodes = self.base.take(nodes) + data.take(starts + depth)
            depth += 1
            has_transition = self.check.take(next_nodes) == nodes
            values = self.value.take(next_nodes)
            matched = np.flatnonzero(has_transition & (values >= 0))
            matches.append((starts[matched], starts[matched] + depth, values[matched]))
            active = np.flatnonzero(has_transition & (starts + depth < limits))
            nodes = next_nodes[active]
            starts = starts[active]
            limits = limits[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))
