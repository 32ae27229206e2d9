"""A balanced kd-tree with vectorised batch queries."""

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """Array-backed kd-tree with its root at index 1.

    Node `n` splits along `axes[n]` at `cuts[n]` into `2n` and `2n + 1`. Its bounding box is `lows[n]` to `highs[n]`.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, max_depth: int
    ) -> tuple["KdTree", list[np.ndarray]]:
        """Split at the median until `max_depth` or a single-point leaf. Return the tree and point indices per leaf."""
        n_leaves = 1 << min(max_depth, max(len(points), 1).bit_length() - 1)
        lows = np.full((2 * n_leaves, points.shape[1]), -np.inf)
        tree = cls(np.zeros(n_leaves, np.int64), np.zeros(n_leaves), lows, -lows)
        members = {1: np.arange(len(points))}
        for node in range(1, n_leaves):
            indices = members.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = points[indices].var(axis=0).argmax()
            mid = len(indices) // 2
            indices = indices[np.argpartition(points[indices, axis], mid)]
            members[left], members[right] = indices[:mid], indices[mid:]
            tree.axes[node], tree.cuts[node] = axis, points[indices[mid], axis]
            tree.lows[[left, right]], tree.highs[[left, right]] = (
                tree.lows[node],
                tree.highs[node],
            )
            tree.highs[left, axis] = tree.lows[right, axis] = tree.cuts[node]
        return tree, list(members.values())

    @property
    def leaves(self) -> int:
        """The number of leaves, a power of two."""
        return len(self.axes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf whose bounding box contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - self.leaves

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, leaf index and squared distance for each leaf box within a point's search radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        distances = np.zeros(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            queries = points[rows]
            distances = np.square(
                queries - np.clip(queries, self.lows[nodes], self.highs[nodes])
            ).sum(axis=1)
            in_range = distances <= squared_radii[rows]
            rows = rows[in_range]
            nodes = nodes[in_range]
            distances = distances[in_range]
        return rows, nodes - self.leaves, distances
