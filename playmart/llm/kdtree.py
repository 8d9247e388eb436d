"""A balanced kd-tree over a bounded number of points."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in which the children of node n are 2n + 1 and 2n + 2.

    Attributes:
        axes, cuts: The split axis and median split value of each internal node.
        leaves: The indices of the points in each leaf.
        low, high: The lower and upper bounds of each leaf's region.
    """

    axes: np.ndarray
    cuts: np.ndarray
    leaves: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float) -> "KdTree":
        """Split at the median of the highest-variance axis, down to `leaf_size` (at least 2)."""
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(np.arange(len(points)), -unbounded, unbounded)]
        axes = []
        splits = []
        for _ in range(math.ceil(math.log2(max(len(points) / leaf_size, 1)))):
            parents, nodes = nodes, []
            for indices, low, high in parents:
                axis = points[indices].var(axis=0).argmax()
                mid = len(indices) // 2
                indices = indices[points[indices, axis].argpartition(mid)]
                split = points[indices[mid], axis]
                axis_mask = np.arange(len(low)) == axis
                nodes.append((indices[:mid], low, np.where(axis_mask, split, high)))
                nodes.append((indices[mid:], np.where(axis_mask, split, low), high))
                axes.append(axis)
                splits.append(split)
        leaves, low, high = zip(*nodes)
        return cls(
            np.array(axes, int),
            np.array(splits),
            list(leaves),
            np.array(low),
            np.array(high),
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query point."""
        nodes = np.zeros(len(points), int)
        for _ in range(len(self.cuts).bit_length()):
            go_right = (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return nodes - len(self.cuts)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's region."""
        squared_distances = np.zeros((len(points), len(self.leaves)))
        for coords, low, high in zip(points.T, self.low.T, self.high.T):
            squared_distances += (
                coords[:, None] - coords[:, None].clip(low, high)
            ) ** 2
        return squared_distances
