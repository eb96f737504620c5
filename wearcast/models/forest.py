"""A random forest for large datasets, grown level by level from aggregated histograms.

Each partition counts its rows by tree, node, class and bin. The counts are shuffled by tree and
summed, so each split is chosen using all rows (Panda et al., 2009). The algorithm matches Spark
ML's random forest: Poisson bootstrap, sqrt(n_features) candidates per node, Gini impurity, and
pruning of sibling leaves that predict the same class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from wearcast.kernels.forest import (
    TreeLevel,
    ForestParams,
    bootstrap,
    choose_splits,
    count_classes,
    descend,
)
from wearcast.models.binned import (
    build_binned_blocks,
    find_split_thresholds,
    generations,
)
from wearcast.models.forest_table import ForestTable
from wearcast.models.settings import TrainingSettings
from wearcast.models.spark_ml import FOREST_TASK_ROWS
from wearcast.models.training_set import TrainingSet
from wearcast.runtime import run_concurrently, materialize, union_all

# Trees in a batch share passes over the data. Each caches up to three bytes per row while it grows.
TREES_PER_BATCH = 25
MAX_CONCURRENT_TREE_BATCHES = 4

# Target histogram cells per split selection task. A tree with more cells still goes to one task.
CELLS_PER_TASK = 2_000_000


def _grow_levels(
    blocks: RDD, trees: range, rules: ForestParams, max_depth: int
) -> list[list[TreeLevel]]:
    """Grow a batch of trees and return each tree's levels. Runs one job per level for the batch."""
    levels = {tree_id: [] for tree_id in trees}
    candidates = {tree_id: rules.candidates(tree_id, 0, 1) for tree_id in trees}
    with generations() as cache:
        state_rdd = blocks.map(partial(bootstrap, trees=trees, seed=rules.seed))
        for depth in range(1, max_depth + 1):
            compute_histograms = partial(
                count_classes, candidates=candidates, n_bins=rules.n_bins
            )
            n_cells = (
                sum(features.size for features in candidates.values())
                * 2
                * rules.n_bins
            )
            best_splits = (
                cache.add(state_rdd)
                .flatMap(compute_histograms)
                .partitionBy(min(len(candidates), math.ceil(n_cells / CELLS_PER_TASK)))
                .mapPartitions(
                    partial(choose_splits, candidates=candidates, rules=rules)
                )
                .collect()
            )
            cache.release(keep=1)
            candidates, splits = {}, {}
            for tree_id, fields in best_splits:
                levels[tree_id].append(level := TreeLevel(*fields))
                if n_active := level.onward.max() + 1:
                    candidates[tree_id] = rules.candidates(tree_id, depth, n_active)
                    splits[tree_id] = level.axis, level.cut, level.onward
            if not splits:
                break
            state_rdd = state_rdd.map(partial(descend, splits=splits))
    return list(levels.values())


def _to_node_arrays(
    levels: Sequence[TreeLevel],
    cuts: Sequence[np.ndarray],
    feature_names: Sequence[str],
) -> tuple[pa.StructArray, np.ndarray]:
    """Return a tree's pruned nodes in ``ForestTable`` format and its normalized gain per feature."""
    n_nodes = 1 + 2 * sum(np.count_nonzero(level.gain) for level in levels)
    feature_idx, bin_idx, left = np.zeros((3, n_nodes), np.int32)
    gain, prob = np.zeros((2, n_nodes))
    nodes = np.array([0])
    next_id = 1
    parents_by_depth = []
    for level in levels:
        is_split = level.gain > 0
        parents = nodes[is_split]
        children = np.arange(next_id, next_id + 2 * len(parents)).reshape(-1, 2)
        feature_idx[nodes], bin_idx[nodes], gain[nodes] = (
            level.axis,
            level.cut,
            level.gain,
        )
        prob[nodes], prob[children] = level.shares[:, 0], level.shares[is_split, 1:]
        left[parents] = children[:, 0]
        nodes = children[level.onward[is_split] >= 0]
        next_id = next_id + children.size
        parents_by_depth.append(parents)

    keep_mask = np.ones(n_nodes, bool)
    for parents in reversed(parents_by_depth):
        children = left[parents] + np.array([[0], [1]])
        can_prune = ~gain[children].any(axis=0) & np.equal(*(prob[children] > 0.5))
        gain[parents[can_prune]], keep_mask[children[:, can_prune]] = 0, False
    left = (keep_mask.cumsum(dtype=np.int32) - 1)[left]
    feature_idx, bin_idx, left, gain, prob = (
        field[keep_mask] for field in (feature_idx, bin_idx, left, gain, prob)
    )

    is_leaf = gain == 0
    threshold = np.zeros(len(gain))
    cut_offsets = np.cumsum([0, *map(len, cuts)])
    threshold[~is_leaf] = np.concatenate(cuts)[
        (cut_offsets[feature_idx] + bin_idx)[~is_leaf]
    ]
    fields = {
        "feature": pa.array(feature_names, pa.string()).take(
            pa.array(feature_idx, mask=is_leaf)
        ),
        "cut": pa.array(threshold, mask=is_leaf),
        "low_child": pa.array(left, mask=is_leaf),
        "high_child": pa.array(left + 1, mask=is_leaf),
        "probability": pa.array(prob, mask=~is_leaf),
    }
    importance = np.bincount(feature_idx, gain, len(cuts)) / (gain.sum() or 1)
    return pa.record_batch(fields).to_struct_array(), importance


def fit_binned_forest(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[ForestTable, dict[str, Any]]:
    """Fit a random forest, drawing each tree's bootstrap sample from the full training set."""
    spark = train.rows.sparkSession
    feature_names = train.feature_names
    counts = train.counts
    cuts = find_split_thresholds(train, settings)
    is_weighted = settings.class_weights and min(counts)
    weights = tuple(counts.total / (2 * n) if is_weighted else 1.0 for n in counts)
    n_bins = max(map(len, cuts)) + 1
    params = ForestParams(
        settings.seed, len(feature_names), n_bins, settings.forest_leaf_rows, weights
    )

    def fit_batch(blocks: RDD, first_tree: int) -> tuple[DataFrame, np.ndarray]:
        tree_ids = range(
            first_tree, min(first_tree + TREES_PER_BATCH, settings.forest_trees)
        )
        tree_levels = _grow_levels(blocks, tree_ids, params, settings.forest_depth)
        nodes, importances = zip(
            *(_to_node_arrays(levels, cuts, feature_names) for levels in tree_levels)
        )
        offsets = np.cumsum([0, *map(len, nodes)], dtype=np.int32)
        nodes_by_tree = pa.ListArray.from_arrays(offsets, pa.concat_arrays(nodes))
        trees_df = spark.createDataFrame(
            pa.table({"tree_id": tree_ids, "nodes": nodes_by_tree})
        )
        return materialize(trees_df), np.sum(importances, axis=0)

    with generations() as cache:
        blocks = cache.add(
            build_binned_blocks(train.in_shards_of(FOREST_TASK_ROWS), cuts)
        )
        # Aim for two tasks per core so that no core is idle while a batch selects its splits.
        concurrency = math.ceil(
            2 * spark.sparkContext.defaultParallelism / blocks.getNumPartitions()
        )
        batch_jobs = [
            partial(fit_batch, blocks, n)
            for n in range(0, settings.forest_trees, TREES_PER_BATCH)
        ]
        batch_dfs, importances = zip(
            *run_concurrently(
                spark, batch_jobs, min(MAX_CONCURRENT_TREE_BATCHES, concurrency)
            )
        )
    forest = ForestTable(union_all(batch_dfs), feature_names)
    normalized_importances = np.sum(importances, axis=0) / (np.sum(importances) or 1)
    importance = dict(zip(feature_names, normalized_importances.tolist()))
    return forest, {"n_trees": forest.n_trees, "impurity_importance": importance}
