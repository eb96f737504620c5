"""Executor-side kernels for growing one level of a random forest (see ``models.forest``)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from wearcast.kernels.bins import Block, make_rng, iter_slices

# Decreases in row-weighted impurity below this threshold are rounding noise.
_MIN_GAIN = 1e-7

_BOOTSTRAP, _CANDIDATES = range(2)

# (entries, features per row, {tree: (bootstrap count per row, active node per sampled row)}).
# A row's count is set to zero once it reaches a leaf. Each entry is encoded as 2 * bin + label.
# Entries are stored in row-major order, so every pass reads memory sequentially.
Shard = tuple[np.ndarray, int, dict[int, tuple[np.ndarray, np.ndarray]]]

# Sparse histograms: (tree index, (bitmap of non-zero cells, counts of those cells)).
Counts = tuple[int, tuple[np.ndarray, np.ndarray]]


class ForestParams(NamedTuple):
    """Parameters shared by all trees in a forest."""

    seed: int
    n_inputs: int
    n_bins: int
    leaf_rows: int
    class_weights: tuple[float, float]

    def candidates(self, tree: int, depth: int, n_nodes: int) -> np.ndarray:
        """Sample ``ceil(sqrt(n_inputs))`` candidate split features for each node."""
        sort_keys = make_rng(self.seed, _CANDIDATES, tree, depth).random(
            (n_nodes, self.n_inputs)
        )
        return sort_keys.argsort()[:, : math.ceil(math.sqrt(self.n_inputs))].astype(
            np.int32
        )


class TreeLevel(NamedTuple):
    """Splits for the active nodes at one depth of a tree. Nodes with a ``gain`` of 0 are leaves.

    Rows whose bin for feature ``axis`` exceeds ``cut`` go to the right child. ``shares`` holds the
    failure probability of the node and its two children. ``onward`` holds each child's index among
    the active nodes at the next depth, or -1 if the child is not active.
    """

    axis: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    shares: np.ndarray
    onward: np.ndarray


def bootstrap(block: Block, trees: Sequence[int], seed: int) -> Shard:
    """Draw a Poisson bootstrap sample for each tree and assign the sampled rows to its root."""
    block_id, bins, labels = block
    samples = {}
    for tree in trees:
        weights = (
            make_rng(seed, _BOOTSTRAP, tree, block_id)
            .poisson(size=len(labels))
            .astype(np.uint8)
        )
        samples[tree] = weights, np.zeros(np.count_nonzero(weights), np.uint8)
    entries = bins.astype(np.min_scalar_type(2 * int(bins.max()) + 1)) * 2 + labels
    return entries.T.ravel(), len(bins), samples


def _iter_sampled_rows(weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield (row offset, sampled rows relative to it, slice into all sampled rows) per chunk."""
    end = 0
    for chunk in iter_slices(len(weights)):
        (rows,) = (weights[chunk] > 0).nonzero()
        start, end = end, end + len(rows)
        yield chunk.start, rows, slice(start, end)


def count_classes(
    shard: Shard, candidates: Mapping[int, np.ndarray], n_bins: int
) -> Iterator[Counts]:
    """Yield each tree's sample counts by candidate feature, active node, bin and class."""
    entries, width, samples = shard
    for tree, features in candidates.items():
        weights, nodes = samples[tree]
        features_by_slot = features.T.astype(np.intp, order="C")
        counts = np.zeros((len(features_by_slot), len(features) * 2 * n_bins), np.int32)
        for offset, rows, span in _iter_sampled_rows(weights):
            row_weights = weights[offset:].take(rows, mode="wrap").astype(np.int32)
            node = nodes[span].astype(np.intp)
            row_starts = rows * width
            chunk = entries[offset * width :]
            node_offsets = node * (2 * n_bins)
            for histograms, feature in zip(counts, features_by_slot):
                idx = feature.take(node, mode="wrap")
                idx += row_starts
                idx[:] = chunk.take(idx, mode="wrap")
                idx += node_offsets
                np.add.at(histograms, idx, row_weights)
        is_nonzero = counts.ravel() > 0
        yield tree, (np.packbits(is_nonzero), counts.compress(is_nonzero))


def choose_splits(
    counted: Iterator[Counts], candidates: Mapping[int, np.ndarray], rules: ForestParams
) -> Iterator[tuple[int, tuple]]:
    """Merge the per-shard histograms and yield each tree's best splits as ``tuple(TreeLevel)``."""
    totals = {}
    for tree, (bitmap, counts) in counted:
        if tree not in totals:
            totals[tree] = np.zeros(candidates[tree].size * 2 * rules.n_bins)
        totals[tree][np.flatnonzero(np.unpackbits(bitmap).view(bool))] += counts
    for tree, counts in totals.items():
        yield tree, tuple(_find_best_splits(counts, candidates[tree], rules))


def _find_best_splits(
    counts: np.ndarray, features: np.ndarray, rules: ForestParams
) -> TreeLevel:
    healthy_weight, failing_weight = rules.class_weights

    def failure_probability(by_class: np.ndarray) -> np.ndarray:
        failing = by_class[1] * failing_weight
        return failing / np.maximum(
            failing + by_class[0] * healthy_weight, np.finfo(float).tiny
        )

    def gini(by_class: np.ndarray) -> np.ndarray:
        return 2 * healthy_weight * by_class[0] * failure_probability(by_class)

    n_nodes, n_candidates = features.shape
    left = (
        counts.reshape(n_candidates, n_nodes, -1, 2)
        .transpose(3, 1, 0, 2)
        .copy()
        .cumsum(axis=-1)
    )
    parent = left[:, :, :1, -1:]
    right = parent - left
    is_valid_split = (
        np.minimum(left[0] + left[1], right[0] + right[1]) >= rules.leaf_rows
    )
    gains = (gini(parent) - gini(left) - gini(right)) * is_valid_split
    slot, threshold = np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), rules.n_bins)
    node = np.arange(n_nodes)
    gain = gains[node, slot, threshold]
    gain[gain < _MIN_GAIN] = 0

    children = np.stack(
        [left[:, node, slot, threshold], right[:, node, slot, threshold]], axis=-1
    )
    is_active = (
        (gain > 0)[:, None]
        & children.all(axis=0)
        & (children.sum(axis=0) >= 2 * rules.leaf_rows)
    )
    child_ids = np.where(is_active, is_active.cumsum().reshape(-1, 2) - 1, -1)
    probs = np.column_stack(
        [failure_probability(parent).ravel(), failure_probability(children)]
    )
    return TreeLevel(features[node, slot], threshold, gain, probs, child_ids)


def descend(shard: Shard, splits: Mapping[int, tuple[np.ndarray, ...]]) -> Shard:
    """Route sampled rows to child nodes using each tree's ``axis``, ``cut`` and ``onward``."""
    entries, width, samples = shard
    next_samples = {}
    for tree, (feature, threshold, child_ids) in splits.items():
        weights, nodes = samples[tree]
        feature = feature.astype(np.intp)
        max_left_entry = 2 * threshold + 1
        max_left_entry = max_left_entry.astype(np.min_scalar_type(max_left_entry.max()))
        child_ids = child_ids.ravel().astype(np.min_scalar_type(-child_ids.size))
        next_weights = weights.copy()
        next_nodes = np.empty(len(nodes), child_ids.dtype)
        for offset, rows, span in _iter_sampled_rows(weights):
            node = nodes[span].astype(np.intp)
            idx = feature.take(node, mode="wrap")
            idx += rows * width
            entry = entries[offset * width :].take(idx, mode="wrap")
            idx[:] = entry > max_left_entry.take(node, mode="wrap")
            idx += node
            idx += node
            next_nodes[span] = child_ids.take(idx, mode="wrap")
            next_weights[offset:][rows.compress(next_nodes[span] < 0)] = 0
        next_samples[tree] = next_weights, next_nodes[next_nodes >= 0]
    return entries, width, next_samples
