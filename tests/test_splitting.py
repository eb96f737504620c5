"""Tests that splits, folds and samples are exactly sized, unbiased and deterministic."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, assert_proportion_close, frame, source
from wearcast.operators.splitting import (
    ClassCounts,
    SplitCounts,
    held_out_counts,
    with_split,
)
from wearcast.plans import preparation
from wearcast.plans.exploration import pair_scatter_sample


@pytest.mark.parametrize(
    ("counts", "share", "held_out"),
    [
        ((20_482, 3_560), 0.2, (4_097, 712)),
        ((5, 5), 0.3, (1, 2)),
        ((100, 0), 0.07, (7, 0)),
        ((0, 1), 0.2, (0, 1)),
        ((9, 3), 0.0, (0, 0)),
        ((9, 3), 1.0, (9, 3)),
        ((0, 0), 0.2, (0, 0)),
    ],
)
def test_split_has_exact_class_counts(spark, counts, share, held_out):
    assert held_out_counts(ClassCounts(*counts), share) == held_out
    df = spark.range(sum(counts)).selectExpr(
        "id AS reading_id", f"int(id < {counts[1]}) label"
    )
    test_rows = frame(with_split(df, share).where("split = 'test'"))
    assert ((test_rows.label == 0).sum(), test_rows.label.sum()) == held_out


def test_split_rejects_out_of_range_test_share(spark, wearing_data):
    with pytest.raises(ValueError, match="between 0 and 1"):
        preparation.stratified_split(spark, wearing_data, test_share=1.5)


def test_split_is_uniform_across_machines_and_ids_and_varies_with_seed(
    spark, wearing_data
):
    rows = frame(preparation.stratified_split(spark, wearing_data)).merge(
        source(wearing_data)
    )
    for group_keys in (rows.machine_id, rows.reading_id // 300):
        for _, split in rows.split.groupby(group_keys):
            assert_proportion_close(split == "test", 0.2)
    reseeded = frame(preparation.stratified_split(spark, wearing_data, seed=7))
    joined = rows[rows.split == "test"].merge(reseeded, on="reading_id")
    assert_proportion_close(joined.split_y == "test", 0.2)


@pytest.mark.parametrize("n_folds", [5, 7])
def test_fold_sizes_match_round_robin_assignment(
    spark, awkward_data, tmp_path, n_folds
):
    rows = frame(
        preparation.stratified_folds(spark, awkward_data, tmp_path, n_folds=n_folds)
    )
    labels = np.sort(source(awkward_data).failure_within_24h)
    expected = zip(labels, np.arange(len(labels)) % n_folds + 1)
    assert sorted(zip(rows.label, rows.fold)) == sorted(expected)
    assert_proportion_close(rows.nsmallest(250, "reading_id").fold == 1, 1 / n_folds)
    assert len(pd.read_parquet(tmp_path / "folds").merge(rows)) == len(labels)


def test_scatter_sample_is_uniform_subset_of_source_readings(spark, medium_data):
    readings = source(medium_data).set_index("reading_id")
    sensor_pairs = frame(pair_scatter_sample(spark, medium_data)).groupby(
        ["x_sensor", "y_sensor"]
    )
    assert len(sensor_pairs) == 3
    for (x, y), sample in sensor_pairs:
        eligible = readings.dropna(subset=[x, y])
        selected = eligible.loc[sample.reading_id]
        assert sample.reading_id.nunique() == len(sample) == 3000
        assert np.array_equal(
            sample[["x", "y", "label"]], selected[[x, y, "failure_within_24h"]]
        )
        assert_proportion_close(sample.label == 1, eligible.failure_within_24h.mean())
        assert_proportion_close(
            selected.ts.dt.month <= 3, (eligible.ts.dt.month <= 3).mean()
        )


@pytest.mark.parametrize("tables", ["awkward_data", "bare_data"])
def test_scatter_sample_keeps_all_non_null_readings_of_small_input(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sample = frame(pair_scatter_sample(spark, data_dir).where("y_sensor = 'rul_hours'"))
    non_null_rows = source(data_dir).dropna(subset=["vibration_rms", "rul_hours"])
    assert sorted(sample.reading_id) == sorted(non_null_rows.reading_id)


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.random_oversample,
        preparation.random_undersample,
        preparation.smote_oversample,
    ],
)
def test_sampling_ignores_row_order_and_partitioning(
    spark, wearing_data, rearranged_data, job
):
    assert_same_rows(job(spark, wearing_data), job(spark, rearranged_data))


@pytest.mark.parametrize(
    "instalments", [[(1, 0), (1, 0), (0, 1)], [(3, 1)], [(2, 0), (5, 2)]]
)
def test_incremental_split_preserves_test_share_per_class(instalments):
    split_counts = SplitCounts()
    for batch_counts in instalments * 200:
        split_counts = split_counts.after(ClassCounts(*batch_counts), 0.2)
        assert split_counts.held == pytest.approx(
            [0.2 * n for n in split_counts.seen], abs=2
        )
