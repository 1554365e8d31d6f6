"""Random-projection trees over one shard of vectors, searched with a shared priority queue."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import offsets_to_row_indices


def build_trees(
    vectors: np.ndarray, trees: int, leaf_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's hyperplanes (in heap order, offset last) and each vector's leaf indices.

    Each node projects its vectors onto the line through two random ones and splits at the median.
    Vectors are first augmented with a coordinate that equalises their norms, reducing maximum inner
    product search to nearest-neighbour search (Bachrach et al., 2014). Queries are augmented with 0.
    """
    rng = np.random.default_rng(seed)
    num_vectors, dimension = vectors.shape
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    points = np.column_stack((scaled, extra_coord)).astype(np.float32)

    depth = ((num_vectors - 1) // leaf_size).bit_length()
    planes = np.zeros((trees, 2**depth, dimension + 1), np.float32)
    leaves = np.zeros((num_vectors, trees), np.int32)
    for tree in range(trees):
        order = np.arange(num_vectors)
        for node in range(1, 2**depth):
            level = node.bit_length()
            start, middle, end = (
                num_vectors * (2 * node - 2**level + n) >> level for n in range(3)
            )
            node_points = points.take(order[start:end], axis=0)
            point_a, point_b = node_points[rng.integers(end - start, size=2)]
            normal = (
                point_a
                - point_b
                + 1e-6 * rng.standard_normal(dimension + 1, np.float32)
            )
            normal /= np.sqrt(normal @ normal)
            projections = node_points @ normal
            split_order = np.argpartition(projections, middle - start)
            order[start:end] = order[start:end][split_order]
            planes[tree, node, :-1] = normal[:-1]
            planes[tree, node, -1] = projections[split_order[middle - start]]
        leaves[order, tree] = offsets_to_row_indices(
            num_vectors * np.arange(2**depth + 1) >> depth
        )
    return planes, leaves


class Forest(NamedTuple):
    """A searchable forest; ``members`` holds each leaf's vector indices, padded with a duplicate."""

    planes: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, planes: np.ndarray, leaves: np.ndarray) -> Forest:
        sizes = np.bincount(leaves[:, 0])
        indices = (np.cumsum(sizes) - sizes)[:, None] + np.arange(sizes.max()) % sizes[
            :, None
        ]
        members = np.argsort(leaves.T, axis=1, kind="stable")[:, indices]
        return cls(planes, members.reshape(-1, sizes.max()))

    def leaves_near(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves by the query's total squared distance to their separating hyperplanes."""
        num_trees, leaves_per_tree, _ = self.planes.shape
        direction = query / np.abs(query).max()
        point = np.append(direction / np.linalg.norm(direction), -1).astype(np.float32)
        margins = memoryview((self.planes @ point).ravel())
        queue = [(0.0, tree * leaves_per_tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree_offset, node = heappop(queue)
            while node < leaves_per_tree:
                margin = margins[tree_offset + node]
                node = 2 * node + (margin >= 0)
                heappush(queue, (cost + margin * margin, tree_offset, node ^ 1))
            yield tree_offset + node - leaves_per_tree
