"""Executor-side kernels for growing one level of a boosted tree (see ``models.boosting``).

A tree is a list of splits. Split ``k`` moves the rows of a leaf whose bin exceeds a threshold into
the new leaf ``k + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from wearcast.kernels.bins import Block, make_rng, iter_slices

# Residuals are quantized to this step, so sums are exact and order-independent up to 2**30 rows.
RESIDUAL_UNIT = 2.0**-21

# Adjacent features share a joint histogram with at most this many cells.
_MAX_JOINT_CELLS = 1024

# (leaf index, feature index, bin threshold)
Split = tuple[int, int, int]

# (splits, margin contribution of each leaf)
Tree = tuple[list[Split], np.ndarray]

# (block, margin of each row, mask of the rows sampled for the current tree)
Shard = tuple[Block, np.ndarray, np.ndarray]


def _assign_leaves(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        goes_right = (leaves == leaf) & (bins[feature] > threshold)
        leaves += goes_right.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


def unfitted(block: Block) -> Shard:
    """Initialize a shard with zero margins and all rows sampled."""
    *_, labels = block
    return block, np.zeros(len(labels)), np.ones(len(labels), bool)


def advance(
    shard: Shard, trees: Sequence[Tree], turn: int, share: float, seed: int
) -> Shard:
    """Update the margins with ``trees`` and subsample rows at rate ``share`` for tree ``turn``."""
    block, margins, _ = shard
    block_id, bins, _ = block
    for splits, leaf_values in trees:
        margins = margins + leaf_values.take(_assign_leaves(bins, splits), mode="wrap")
    return (
        block,
        margins,
        make_rng(seed, turn, block_id).random(len(margins), np.float32) < share,
    )


def _group_features(sizes: Sequence[int]) -> list[range]:
    groups, start = [], 0
    for feature in range(1, len(sizes)):
        if (
            math.prod(max(size, 2) for size in sizes[start : feature + 1])
            > _MAX_JOINT_CELLS
        ):
            groups.append(range(start, feature))
            start = feature
    return [*groups, range(start, len(sizes))]


def sum_residuals(
    shards: Iterator[Shard],
    splits: Sequence[Split],
    wanted: Sequence[int],
    sizes: Sequence[int],
    is_first_tree: bool,
) -> Iterator[np.ndarray]:
    """Yield a residual histogram of the sampled rows, indexed by leaf, feature and bin.

    ``wanted`` lists the leaves to aggregate and ``sizes`` gives the number of bins per feature.
    The real part holds the residual sum and the imaginary part the row count, so a single
    addition updates both.
    """
    groups = _group_features(sizes)
    joint_hists = [
        np.zeros((len(wanted), *(sizes[i] for i in group)), complex) for group in groups
    ]
    for (_, bins, labels), margins, is_sampled in shards:
        leaves = _assign_leaves(bins, splits)
        leaf_slots = np.zeros_like(leaves)
        for slot, leaf in enumerate(wanted, start=1):
            leaf_slots += (leaves == leaf).view(np.uint8) * leaf_slots.dtype.type(slot)
        selected_rows = np.flatnonzero(is_sampled & (leaf_slots > 0))
        for chunk in iter_slices(len(selected_rows)):
            rows = selected_rows[chunk]
            signs = labels.take(rows, mode="wrap") * 2.0 - 1
            with np.errstate(over="ignore"):
                neg_gradient = (
                    4
                    * signs
                    / (1 + np.exp(2 * signs * margins.take(rows, mode="wrap")))
                )
            residuals = signs if is_first_tree else neg_gradient
            increments = np.rint(residuals * (1 / RESIDUAL_UNIT)) * RESIDUAL_UNIT + 1j
            slot = leaf_slots.take(rows, mode="wrap") - 1
            for group, hist in zip(groups, joint_hists):
                flat_idx = slot.astype(np.min_scalar_type(hist.size))
                for feature in group:
                    flat_idx *= sizes[feature]
                    flat_idx += bins[feature].take(rows, mode="wrap")
                np.add.at(hist.ravel(), flat_idx.astype(np.intp), increments)

    marginals = np.zeros((len(wanted), len(sizes), max(sizes)), complex)
    for group, hist in zip(groups, joint_hists):
        for feature in group:
            marginals[:, feature, : sizes[feature]] = hist.reshape(
                *hist.shape[:2], -1
            ).sum(axis=2)
            hist = hist.sum(axis=1)
    yield marginals
