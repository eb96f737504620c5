"""Tests for the single-feature swaps between rows used by permutation importance."""

import numpy as np

from tests import support
from wearcast.kernels.trees import Trees
from wearcast.models.linear import LinearModel
from wearcast.models.network import Network
from wearcast.operators import joins
from wearcast.operators.importance import Scorer, permutation_importance


def test_traversing_only_changed_paths_matches_full_traversal():
    rng = np.random.default_rng(1)
    node_ids = np.arange(63)
    left, right = (
        np.where(node_ids < 31, 2 * node_ids + offset, node_ids) for offset in (1, 2)
    )
    split_features = rng.integers(4, size=63)
    node_values = rng.normal(size=63).round(1)
    trees = Trees.from_nodes([0, 2, 9, 40], split_features, node_values, left, right)
    features, donors = rng.normal(size=(2, 500, 5)).round(1)
    sums = trees.swapped_sums(features, donors)
    for feature_index in range(5):
        swapped = np.where(np.arange(5) == feature_index, donors, features)
        assert np.array_equal(sums[:, feature_index], trees.leaf_value_sum(swapped))


def test_shuffle_join_shuffles_donors_once_per_repeat_and_matches_broadcast(
    spark, monkeypatch
):
    columns = (
        "id AS reading_id",
        "int(sin(id) > 0) AS label",
        "array(sin(id), cos(id)) features",
    )
    vectors_df = spark.range(0, 100, 1, 2).selectExpr(*columns)
    model = LinearModel(0.0, [2.0, 0.5])
    broadcast_df = permutation_importance(vectors_df, model, ["x", "y"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = permutation_importance(vectors_df, model, ["x", "y"])
    assert (
        sum(
            {"donor", "repeat"} <= names
            for names in support.shuffled_columns(shuffled_df)
        )
        == 1
    )
    support.assert_same_rows(shuffled_df, broadcast_df)


def test_network_evaluates_each_pair_once_and_matches_base_scorer(spark):
    donor_expr = "array(cos(id), id % 3, if(id = 7, double('NaN'), 1)) AS donor"
    pairs_df = spark.range(0, 300, 1, 2).selectExpr(
        "id", "array(sin(id), id % 2, 1) features", donor_expr
    )
    network = Network.untrained((3, 16, 8, 1), seed=1)
    actual_df, expected_df = (
        df.selectExpr("id", "slot", "string(probability)")
        for df in (network.score_swaps(pairs_df), Scorer.score_swaps(network, pairs_df))
    )
    plan = support.physical_plan(actual_df)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("Generate") < plan.index("ArrowEvalPython")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
