"""Vectorized binary tree traversal that advances a batch of rows one level at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from wearcast.kernels.vectors import to_matrix, to_vectors

# All indices used here are in bounds, and "wrap" is NumPy's fastest bounds-handling mode.
_take = partial(np.ndarray.take, mode="wrap")


class Trees(NamedTuple):
    """A tree ensemble stored as flat node arrays.

    Node ``i`` routes a row to ``children[2 * i]`` if feature ``axis[i]`` is at most ``value[i]``,
    otherwise to ``children[2 * i + 1]``. A leaf points to itself, and its ``value`` is its output.
    """

    roots: np.ndarray
    axis: np.ndarray
    value: np.ndarray
    children: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, roots, axis, value, low, high) -> Trees:
        """Build an ensemble from per-node sequences and compute its maximum depth."""
        children = np.column_stack([low, high]).astype(np.intp)
        level, depth = np.asarray(roots), 0
        while len(level := children[level[children[level, 0] != level]].ravel()):
            depth += 1
        axis = np.asarray(axis, np.intp)
        value = np.asarray(value, float)
        return cls(np.asarray(roots), axis, value, children.ravel(), depth)

    def leaf_value_sum(self, points: np.ndarray) -> np.ndarray:
        """Sum each point's leaf values across all trees.

        Trees are summed in a fixed order, so points that reach the same leaves tie exactly.
        """
        flat_points = points.ravel()
        row_starts = np.arange(len(points)) * points.shape[1]
        total = np.zeros(len(points))
        for node in self.roots:
            for _ in range(self.depth):
                feature_value = _take(flat_points, row_starts + _take(self.axis, node))
                node = _take(
                    self.children,
                    node + node + (feature_value > _take(self.value, node)),
                )
            total += _take(self.value, node)
        return total

    def swapped_sums(self, points: np.ndarray, donors: np.ndarray) -> np.ndarray:
        """Compute ``leaf_value_sum`` with each feature in turn replaced by its value in ``donors``.

        A swap reaches a different leaf only if it flips a split on the point's original decision
        path, so the tree is traversed again only for those swaps.
        """
        flat_points = points.ravel()
        flat_donors = donors.ravel()
        width = points.shape[1]
        row_starts = np.arange(len(points)) * width
        total = np.zeros(len(flat_points))
        for root in self.roots:
            node = np.full(len(points), root)
            flips_split = np.zeros(len(flat_points), bool)
            for _ in range(self.depth):
                idx = row_starts + _take(self.axis, node)
                threshold = _take(self.value, node)
                goes_right = _take(flat_points, idx) > threshold
                flips_split[
                    idx.compress(goes_right != (_take(flat_donors, idx) > threshold))
                ] = True
                node = _take(self.children, node + node + goes_right)
            leaf_values = _take(self.value, node).repeat(width)

            node, swaps = root, np.flatnonzero(flips_split)
            swap_row_starts = swaps - swaps % width
            replacements = flat_donors[swaps]
            for _ in range(self.depth):
                idx = swap_row_starts + _take(self.axis, node)
                feature_value = np.where(
                    idx == swaps, replacements, _take(flat_points, idx)
                )
                node = _take(
                    self.children,
                    node + node + (feature_value > _take(self.value, node)),
                )
            leaf_values[swaps] = _take(self.value, node)
            total += leaf_values
        return total.reshape(points.shape)


def leaf_value_function(broadcast: Broadcast) -> Callable[[pa.Array], pa.Array]:
    """Return an Arrow UDF body that sums leaf values using a broadcast ``tuple(Trees)``."""

    def leaf_value_sum(vectors: pa.Array) -> pa.Array:
        return pa.array(Trees(*broadcast.value).leaf_value_sum(to_matrix(vectors)))

    return leaf_value_sum


def permuted_leaf_value_function(
    broadcast: Broadcast,
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Like ``leaf_value_function``, but replace each feature in turn with a donor row's value.

    The result is NaN for features where the donor has the same value.
    """

    def permuted_leaf_values(vectors: pa.Array, donors: pa.Array) -> pa.Array:
        trees = Trees(*broadcast.value)
        original = to_matrix(vectors)
        replacements = to_matrix(donors)
        return to_vectors(
            np.where(
                original != replacements,
                trees.swapped_sums(original, replacements),
                np.nan,
            )
        )

    return permuted_leaf_values
