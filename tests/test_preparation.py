"""Tests for the training data preparation job and its output artifacts."""

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.support import assert_same_rows, read_json, frame, stack_vectors
from wearcast.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wearcast.operators.preprocess import Preprocessor
from wearcast.operators.resampling import STRATEGIES
from wearcast.plans import preparation
from wearcast.plans.prepared import PreparedData, history_and_holdout, write_prepared
from wearcast.sources.outputs import MissingArtifactError


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("prepared")


@pytest.fixture(scope="module")
def prepared(spark, wearing_data, folder):
    return preparation.prepare_training_data(spark, wearing_data, folder)


def test_vectors_match_pandas_reference_fitted_on_train_split(
    spark, wearing_data, prepared
):
    pdf = frame(prepared).merge(
        frame(preparation.engineer_features(spark, wearing_data))
    )
    is_train = pdf.split == "train"
    numeric = pdf[list(NUMERIC_FEATURES)]
    numeric = numeric.fillna(numeric[is_train].median())
    blocks = [(numeric - numeric[is_train].mean()) / numeric[is_train].std(ddof=0)]
    for column in CATEGORICAL_FEATURES:
        observed = pdf[column][is_train].dropna()
        blocks += [
            pdf[column].fillna(observed.mode()[0]) == level
            for level in sorted(set(observed))
        ]
    assert np.allclose(stack_vectors(pdf.features), np.column_stack(blocks))


def test_folds_are_stratified_and_assigned_only_to_train_rows(prepared):
    pdf = frame(prepared)
    train = pdf[pdf.split == "train"]
    assert len(train) == 960 and pdf.fold.count() == 960
    for subset in (train, train[train.label == 0], train[train.label == 1]):
        assert np.ptp(subset.fold.value_counts()[[1, 2, 3, 4, 5]]) <= 1


def test_training_sets_exclude_test_rows(prepared, folder):
    train = frame(prepared.where("split = 'train'"))
    for strategy in STRATEGIES:
        saved = pd.read_parquet(folder / "training_sets" / f"strategy={strategy}")
        assert saved.reading_id.isin(train.reading_id).all()
        assert saved.label.mean() == (
            train.label.mean() if strategy == "baseline" else 0.5
        )


def test_metadata_and_leakage_report_describe_the_run(prepared, folder):
    metadata = read_json(folder / "metadata.json")
    n_failing = prepared.where("split = 'train' AND label = 1").count()
    assert (metadata["n_train"], metadata["n_test"]) == (960, 240)
    assert metadata["class_balance"] == {"0": 960 - n_failing, "1": n_failing}
    assert {"failure_type", "estimated_repair_cost"} <= set(metadata["dropped_columns"])
    assert pd.read_parquet(folder / "leakage_crosstab").one_sided.all()
    assert len(pd.read_parquet(folder / "leakage_rule_checks")) == 3


def test_reloaded_preprocessor_produces_same_vectors(
    spark, wearing_data, prepared, folder
):
    preprocessor = Preprocessor.load(spark, folder)
    transformed_df = preprocessor.transform(
        preparation.engineer_features(spark, wearing_data)
    )
    assert transformed_df.join(prepared, ["reading_id", "features"]).count() == 1200
    assert read_json(folder / "feature_names.json") == preprocessor.feature_names


def test_no_leakage_from_test_rows_or_dropped_columns(spark, prepared, tmp_path):
    test_ids = set(frame(prepared.where("split = 'test'")).reading_id)
    dropped_overrides = {
        "ts": samples.START_TIME,
        "machine_id": 9,
        "failure_type": "",
        "estimated_repair_cost": 1,
    }
    test_overrides = {"rpm": 1e9, "machine_type": "Crane"}
    readings = [
        row
        | dropped_overrides
        | (test_overrides if row["reading_id"] in test_ids else {})
        for row in samples.learnable_tables()["readings"]
    ]
    data_dir = samples.write_tables(tmp_path, readings=readings)
    modified_df = preparation.prepare_training_data(spark, data_dir)
    assert_same_rows(
        modified_df.where("split = 'train'"), prepared.where("split = 'train'")
    )


def test_load_rejects_partial_output_from_failed_rerun(spark, wearing_data, tmp_path):
    features = history_and_holdout(spark, wearing_data)
    write_prepared(features, tmp_path, ("baseline",), seed=1)
    assert PreparedData.load(spark, tmp_path, "baseline").test.count() == 600
    with pytest.raises(MissingArtifactError, match="smote training set"):
        PreparedData.load(spark, tmp_path, "smote")

    with pytest.raises(ValueError):
        write_prepared(features, tmp_path, ("no such strategy",), seed=1)
    with pytest.raises(MissingArtifactError, match="half written"):
        PreparedData.load(spark, tmp_path, "baseline")


def test_high_cardinality_column_is_imputed_and_encoded(spark, tmp_path):
    machine_types = [f"type {n:05}" for n in range(10_001)] + ["type 00007", None]
    readings = [
        samples.make_reading(n, machine_type=name)
        for n, name in enumerate(machine_types)
    ]
    holdout = [samples.make_reading(20_000, machine_type="unseen")]
    data_dir = samples.write_tables(
        tmp_path, readings=readings, holdout_readings=holdout
    )
    imputed_df = preparation.impute_missing_values(spark, data_dir).where(
        "reading_id = 10002"
    )
    assert imputed_df.first().machine_type == "type 00007"
    encoded_df = preparation.one_hot_encode(spark, data_dir).where(
        "reading_id >= 10000"
    )
    one_hot = stack_vectors(frame(encoded_df.sort("reading_id")).type_flags)
    assert one_hot.shape == (4, 10_001)
    assert np.argwhere(one_hot).tolist() == [[0, 10_000], [1, 7], [2, 7]]
