"""Gradient boosting for large datasets, growing trees level by level from aggregated histograms.

The algorithm matches Spark ML's boosting (Friedman, 2002): the first tree fits the labels as -1
and 1, later trees fit the negative gradient of the log loss, and splits reduce the variance.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.trees import BroadcastTrees
from wearcast.kernels.boosting import Split, Tree, advance, sum_residuals, unfitted
from wearcast.kernels.trees import Trees
from wearcast.models.binned import (
    build_binned_blocks,
    find_split_thresholds,
    generations,
)
from wearcast.models.settings import TrainingSettings
from wearcast.models.training_set import TrainingSet
from wearcast.operators.importance import Scorer
from wearcast.sources.outputs import read_json, write_json

# Target rows per task. A pass is so fast that smaller tasks are not worth the launch overhead.
TASK_ROWS = 1_000_000

# Above this many tasks, histograms are merged with treeReduce before they reach the driver.
MAX_COLLECTED_TASKS = 64

# Recompute the margins from the binned data after this many trees to keep the RDD lineage short.
LINEAGE_TREES = 25


class BoostedTrees(Scorer):
    """Gradient-boosted trees whose leaf values sum to half the log-odds of failure."""

    def __init__(self, spark: SparkSession, nodes: dict[str, list]):
        self.nodes = nodes
        self._trees = BroadcastTrees(spark, Trees.from_nodes(**nodes))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a failure ``probability`` column computed from ``features``."""
        margin = self._trees.leaf_value_sum("features")
        return df.withColumn("probability", _probability(margin))

    def score_swaps(self, pairs_df: DataFrame) -> DataFrame:
        """Score feature swaps, passing each pair to the trees once instead of once per slot."""
        margins = self._trees.swapped_values("features", "donor")
        exploded_df = pairs_df.select(
            "*", F.posexplode_outer(margins).alias("slot", "margin")
        )
        changed_df = exploded_df.where(~F.isnan("margin"))
        return changed_df.withColumn("probability", _probability(F.col("margin"))).drop(
            "margin"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``boosted_trees.json`` into ``folder``."""
        write_json(spark, f"{folder}/boosted_trees.json", self.nodes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        """Load a model written by ``save``, with no loss of precision."""
        return cls(spark, read_json(spark, f"{folder}/boosted_trees.json"))


def _probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-2 * margin))


def _sum_histograms(histograms: RDD) -> np.ndarray:
    if histograms.getNumPartitions() > MAX_COLLECTED_TASKS:
        return histograms.treeReduce(operator.add)
    return sum(histograms.collect())


def _best_split(histogram: np.ndarray) -> tuple[float, int, int, complex, complex]:
    """Return a leaf's best split: squared error reduction, feature, bin, left and right sums."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    denominator = np.maximum(left.imag * right.imag * (left.imag + right.imag), 1)
    gains = (left.real * right.imag - right.real * left.imag) ** 2 / denominator
    best_idx = divmod(int(gains.argmax()), gains.shape[1])
    return gains[best_idx], *best_idx, left[best_idx], right[best_idx]


def _grow_tree(
    state_rdd: RDD, sizes: Sequence[int], max_depth: int, is_first_tree: bool
) -> tuple[list[Split], np.ndarray, np.ndarray]:
    """Grow a tree and return its splits, mean residual per leaf and gain per feature.

    Runs one job per level. Only the smaller child's histogram is computed from the data; its
    sibling's is obtained by subtracting it from the parent's.
    """
    aggregate = partial(sum_residuals, sizes=sizes, is_first_tree=is_first_tree)

    def compute_histograms(leaves: list[int]) -> np.ndarray:
        return _sum_histograms(
            state_rdd.mapPartitions(partial(aggregate, splits=splits, wanted=leaves))
        )

    splits, gains = [], np.zeros(len(sizes))
    active_leaves = dict(enumerate(compute_histograms([0])))
    leaf_totals = [active_leaves[0][0].sum()]
    for depth in range(1, max_depth + 1):
        siblings = []
        for leaf, histogram in active_leaves.items():
            gain, feature_idx, bin_idx, left, right = _best_split(histogram)
            if gain > 0:
                splits.append((leaf, feature_idx, bin_idx))
                gains[feature_idx] += gain
                leaf_totals[leaf] = left
                leaf_totals.append(right)
                children_by_size = (
                    (leaf, len(splits))
                    if left.imag <= right.imag
                    else (len(splits), leaf)
                )
                siblings.append((*children_by_size, histogram))
        if depth == max_depth or not siblings:
            break
        active_leaves = {}
        histograms = compute_histograms([smaller for smaller, *_ in siblings])
        for (smaller, larger, parent_histogram), histogram in zip(siblings, histograms):
            active_leaves |= {smaller: histogram, larger: parent_histogram - histogram}
    return splits, np.real(leaf_totals) / np.maximum(np.imag(leaf_totals), 1), gains


def _to_node_arrays(
    trees: Sequence[Tree], cuts: Sequence[np.ndarray]
) -> dict[str, list]:
    """Convert trees to the node arrays expected by ``Trees.from_nodes``."""
    roots, nodes = [], {}
    for splits, leaf_values in trees:
        roots.append(root := len(nodes))
        leaf_to_node = {0: root}
        for new_leaf, (leaf, feature_idx, bin_idx) in enumerate(splits, start=1):
            children = root + 2 * new_leaf - 1, root + 2 * new_leaf
            nodes[leaf_to_node[leaf]] = (
                feature_idx,
                float(cuts[feature_idx][bin_idx]),
                *children,
            )
            leaf_to_node[leaf], leaf_to_node[new_leaf] = children
        for leaf, node in leaf_to_node.items():
            nodes[node] = 0, float(leaf_values[leaf]), node, node
    fields = map(list, zip(*(nodes[node] for node in range(len(nodes)))))
    return {"roots": roots, **dict(zip(("axis", "value", "low", "high"), fields))}


def _partition_blocks(blocks: RDD, n_rows: int) -> RDD:
    """Repartition blocks evenly across one wave of tasks, each reading its blocks sequentially."""
    n_tasks = min(blocks.context.defaultParallelism, math.ceil(n_rows / TASK_ROWS))
    return blocks.keyBy(operator.itemgetter(0)).partitionBy(n_tasks).values()


def fit_binned_boosting(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[BoostedTrees, dict[str, Any]]:
    """Fit stochastic gradient boosting with log loss. The trees do not depend on the cluster."""
    cuts = find_split_thresholds(train, settings)
    bin_counts = [len(feature_cuts) + 1 for feature_cuts in cuts]
    initial_rdd = _partition_blocks(
        build_binned_blocks(train.rows, cuts), train.counts.total
    ).map(unfitted)
    update_state = partial(
        advance, share=settings.boosting_row_share, seed=settings.seed
    )
    trees, gains = [], np.zeros(len(bin_counts))
    with generations() as cache:
        for iteration in range(settings.boosting_trees):
            if iteration % LINEAGE_TREES == 0:
                state_rdd, n_applied = initial_rdd, 0
            state_rdd = cache.add(
                state_rdd.map(
                    partial(update_state, trees=trees[n_applied:], turn=iteration)
                )
            )
            splits, leaf_means, tree_gains = _grow_tree(
                state_rdd, bin_counts, settings.boosting_depth, iteration == 0
            )
            cache.release(keep=1)
            trees.append(
                (
                    splits,
                    leaf_means * (settings.boosting_learning_rate if iteration else 1),
                )
            )
            gains, n_applied = gains + tree_gains, iteration
    importance = dict(zip(train.feature_names, (gains / (gains.sum() or 1)).tolist()))
    model = BoostedTrees(train.rows.sparkSession, _to_node_arrays(trees, cuts))
    return model, {
        "n_trees": len(trees),
        "impurity_importance": importance,
        "format": "boosted_trees",
    }
