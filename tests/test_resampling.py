"""Tests for the training set resampling strategies."""

import numpy as np
import pytest

from tests import samples
from tests.support import (
    assert_same_rows,
    assert_proportion_close,
    brute_force_neighbours,
    frame,
    stack_vectors,
    physical_plan,
    shuffled_columns,
    source,
)
from wearcast.operators import joins
from wearcast.operators.resampling import rebalance, smote
from wearcast.plans import preparation


def test_oversampling_keeps_all_rows_and_duplicates_minority_uniformly(
    spark, wearing_data
):
    rows = frame(preparation.random_oversample(spark, wearing_data))
    originals = rows[~rows.is_copy]
    copies = rows[rows.is_copy]
    minority_ids = originals.reading_id[originals.label == 1]
    assert sorted(originals.reading_id) == sorted(source(wearing_data).reading_id)
    assert rows.label.mean() == 0.5
    assert copies.reading_id.isin(minority_ids).all()
    assert_proportion_close(copies.reading_id < 400, (minority_ids < 400).mean())


def test_undersampling_keeps_minority_and_samples_majority_uniformly(
    spark, wearing_data
):
    rows = frame(preparation.random_undersample(spark, wearing_data))
    ids_by_label = dict(
        iter(source(wearing_data).groupby("failure_within_24h").reading_id)
    )
    assert rows.reading_id.is_unique and rows.label.mean() == 0.5
    assert sorted(rows.reading_id[rows.label == 1]) == sorted(ids_by_label[1])
    assert_proportion_close(
        rows.reading_id[rows.label == 0] < 400, (ids_by_label[0] < 400).mean()
    )


@pytest.mark.parametrize("tables", ["wearing_data", "awkward_data"])
def test_smote_interpolates_between_reading_and_nearest_neighbour(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = frame(preparation.smote_oversample(spark, data_dir))
    real = rows[~rows.is_synthetic].set_index("reading_id")
    synthetic = rows[rows.is_synthetic]
    assert sorted(real.index) == sorted(source(data_dir).reading_id)
    assert real.neighbour_id.isna().all() and real.gap.isna().all()
    assert rows.label.mean() == 0.5

    minority = real[real.label == 1]
    neighbours = brute_force_neighbours(
        minority.index.to_numpy(), stack_vectors(minority.features)
    )
    matched = synthetic.merge(neighbours, on=["reading_id", "neighbour_id"])
    assert len(matched) == len(synthetic) > 0
    start, end = (
        stack_vectors(real.features[ids])
        for ids in (matched.reading_id, matched.neighbour_id)
    )
    gap = matched[["gap"]].to_numpy()
    assert np.allclose(
        stack_vectors(matched.features), start + gap * (end - start), rtol=0, atol=1e-12
    )
    assert matched.gap.between(0, 1, inclusive="left").all()
    assert_proportion_close(matched.gap < 0.3, 0.3)
    assert_proportion_close(matched.neighbour_rank == 5, 0.2)


@pytest.mark.parametrize(
    ("labels", "over_sampling", "smote", "under_sampling"),
    [
        ([0, 0, 1, 1, 1, 1, 1], (5, 5), (5, 5), (2, 2)),
        ([0, 0, 0, 1], (3, 3), (3, 1), (1, 1)),
        ([0, 1, 0, 1], (2, 2), (2, 2), (2, 2)),
    ],
    ids=["healthy is rarer", "one rare row", "already even"],
)
def test_class_counts_on_tiny_inputs(
    spark, tmp_path, labels, over_sampling, smote, under_sampling
):
    readings = [
        samples.make_reading(n, label, rpm=500.0 + n) for n, label in enumerate(labels)
    ]
    data_dir = samples.write_tables(tmp_path, readings=readings)
    report = preparation.resampling_report(spark, data_dir).collect()
    assert {row.strategy: (row.n_healthy, row.n_failing) for row in report} == {
        "baseline": (labels.count(0), labels.count(1)),
        "over_sampling": over_sampling,
        "smote": smote,
        "under_sampling": under_sampling,
    }


def test_smote_shuffle_join_matches_broadcast_join(spark, wearing_data, monkeypatch):
    broadcast_df = preparation.smote_oversample(spark, wearing_data)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = preparation.smote_oversample(spark, wearing_data)
    assert "Broadcast" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_smote_exact_strategy_balances_classes(spark, wearing_data):
    vectors_df = preparation.preprocess_features(spark, wearing_data)
    assert frame(rebalance(vectors_df, "smote_exact")).label.mean() == 0.5


def test_rebalance_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="unknown strategy"):
        rebalance(spark.range(1), "bootstrap")


def test_smote_shuffles_at_most_one_vector_column_per_exchange(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    columns = (
        "id AS reading_id",
        "int(id < 8) AS label",
        "array(sqrt(id)) AS features",
    )
    shuffles = shuffled_columns(smote(spark.range(0, 40, 1, 2).selectExpr(*columns)))
    assert max(len(names & {"features", "start", "end"}) for names in shuffles) == 1


def test_lookup_join_scales_shuffle_partitions_with_input_size(spark):
    df = spark.range(6).selectExpr("id % 3 AS id")
    lookup_df = spark.range(3).selectExpr("id", "-id AS negated")
    joined_df = joins.lookup_join(df, 2**28, lookup_df, 2**26, "id")
    assert ", 17), REPARTITION_BY_NUM" in physical_plan(joined_df)
    assert sorted(joined_df.collect()) == [(n // 2, -(n // 2)) for n in range(6)]


def test_smote_interpolates_without_higher_order_functions(spark):
    columns = (
        "id AS reading_id",
        "int(id < 8) AS label",
        "array(sin(id), cos(id)) AS features",
    )
    balanced_df = smote(spark.range(0, 40, 1, 2).selectExpr(*columns))
    assert "lambdafunction" not in physical_plan(balanced_df.select("features"))
    rows = frame(balanced_df)
    synthetic = rows[rows.draw.notna()]
    features_by_id = rows[rows.draw.isna()].set_index("reading_id").features
    start, end = (
        stack_vectors(features_by_id[ids.astype(int)])
        for ids in (synthetic.reading_id, synthetic.neighbour_id)
    )
    assert len(synthetic) == 24
    assert np.array_equal(
        stack_vectors(synthetic.features),
        start + synthetic[["gap"]].values * (end - start),
    )
