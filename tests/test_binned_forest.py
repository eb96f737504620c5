"""Test the random forest trained on packed feature bins."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import frame
from wearcast.kernels import forest as kernel
from wearcast.kernels.bins import SLICE_ROWS, quantile_cuts
from wearcast.models import forest


def test_splits_maximize_gini_gain_over_bootstrap_samples_from_all_shards(spark):
    rng = np.random.default_rng(1)
    weights = np.array([0.7, 1.8])
    bins = rng.integers(8, size=(5, 900), dtype=np.uint8)
    labels = (bins[0] + bins[1] + rng.normal(0, 2, 900) > 9).astype(np.uint8)
    blocks = list(zip(range(3), np.hsplit(bins, 3), np.split(labels, 3)))
    params = kernel.ForestParams(
        seed=7, n_inputs=5, n_bins=8, leaf_rows=5, class_weights=tuple(weights)
    )
    (levels,) = forest._grow_levels(
        spark.sparkContext.parallelize(blocks, 3), range(1), params, 6
    )
    bootstrap_counts = np.hstack(
        [kernel.bootstrap(block, [0], 7)[2][0][0] for block in blocks]
    )

    def gini(rows: np.ndarray) -> float:
        class_totals = np.bincount(labels[rows], minlength=2) * weights
        return class_totals.sum() - class_totals @ class_totals / class_totals.sum()

    def split_rows(rows: np.ndarray, feature: int, cut: int) -> list[np.ndarray]:
        return [rows[bins[feature, rows] <= cut], rows[bins[feature, rows] > cut]]

    def gain(rows: np.ndarray, feature: int, cut: int) -> float:
        children = split_rows(rows, feature, cut)
        return (
            gini(rows) - sum(map(gini, children)) if min(map(len, children)) >= 5 else 0
        )

    assert len(levels) == 6
    nodes = [np.arange(900).repeat(bootstrap_counts)]
    for depth, level in enumerate(levels):
        candidates = params.candidates(0, depth, len(nodes))
        next_nodes = []
        for rows, features, feature, cut, actual_gain, _, child_ids in zip(
            nodes, candidates, *level, strict=True
        ):
            best_gain = max(
                gain(rows, candidate, bin_index)
                for candidate in features
                for bin_index in range(8)
            )
            assert [actual_gain, gain(rows, feature, cut)] == pytest.approx(
                [best_gain, best_gain], abs=1e-7
            )
            next_nodes += [
                child
                for child, child_id in zip(split_rows(rows, feature, cut), child_ids)
                if child_id >= 0
            ]
        nodes = next_nodes


def test_quantile_cuts_split_evenly_and_preserve_rare_values():
    assert quantile_cuts(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert quantile_cuts(np.array([0.0] * 99 + [1]), 4).tolist() == [0.5]
    assert quantile_cuts(np.ones(9), 4).tolist() == []


@pytest.mark.parametrize("n_bins", [8, 200, 300])
def test_rows_are_packed_contiguously_then_routed_and_counted_across_slices(n_bins):
    rng = np.random.default_rng(2)
    n_rows = 2 * SLICE_ROWS + 7
    cut = n_bins - 3
    bins = rng.integers(n_bins, size=(3, n_rows)).astype(np.min_scalar_type(n_bins))
    labels = rng.integers(2, size=n_rows, dtype=np.uint8)
    shard = entries, _, samples = kernel.bootstrap((0, bins, labels), [0], seed=1)
    assert np.array_equal(
        entries.reshape(n_rows, 3), 2 * bins.T.astype(int) + labels[:, None]
    )

    high_child_only_split = np.array([1]), np.array([cut]), np.array([[-1, 0]])
    next_level_shard = kernel.descend(shard, {0: high_child_only_split})
    ((_, (_, counts)),) = kernel.count_classes(
        next_level_shard, {0: np.array([[2]])}, n_bins
    )
    expected = np.bincount(
        2 * bins[2].astype(int) + labels, samples[0][0] * (bins[1] > cut)
    )
    assert np.array_equal(counts, expected[expected > 0])
