"""Tests for training and cross-validation, using holdout metrics and exact round trips."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from tests import samples
from tests.support import (
    FAST_TRAINING_SETTINGS,
    assert_same_rows,
    read_json,
    expected_metrics,
    frame,
    stack_vectors,
    source,
)
from wearcast.catalog import JOBS
from wearcast.models.settings import MODEL_NAMES
from wearcast.runtime import run_concurrently


@pytest.fixture(scope="module")
def outputs(spark, wearing_data, medium_data, tmp_path_factory):
    """Train each model with default settings and return output directories by dataset and model."""
    output_dirs = {
        data_dir: {name: tmp_path_factory.mktemp(name) for name in MODEL_NAMES}
        for data_dir in (wearing_data, medium_data)
    }
    jobs = [
        partial(JOBS[f"train_{name}"], spark, data_dir, output_dir)
        for data_dir, dirs_by_model in output_dirs.items()
        for name, output_dir in dirs_by_model.items()
    ]
    run_concurrently(spark, jobs)
    return output_dirs


@pytest.fixture(scope="module")
def trained(outputs, wearing_data):
    return outputs[wearing_data]


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_meets_minimum_metrics_on_sample_data(outputs, medium_data, name):
    metrics = expected_metrics(
        pd.read_parquet(outputs[medium_data][name] / "predictions")
    )
    assert metrics["f1"] >= 0.7 and metrics["roc_auc"] >= 0.97


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_predicts_holdout_failures(wearing_data, trained, name):
    scores = pd.read_parquet(trained[name] / "predictions")
    assert sorted(scores.reading_id) == sorted(
        source(wearing_data, "holdout_readings").reading_id
    )
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability >= 0.5)).all()
    metrics = expected_metrics(scores)
    assert metrics["f1"] > 0.8 and metrics["roc_auc"] > 0.97


def test_network_saves_training_metadata(trained):
    model_dir = trained["neural_network"] / "model"
    metadata = read_json(model_dir / "model.json")
    assert read_json(model_dir / "network.json")["sizes"][1:] == [128, 64, 32, 1]
    assert (metadata["activation"], metadata["penalty"]) == ("relu", "L2 0.001")
    assert metadata["solver"].startswith("adam") and "10%" in metadata["stopping_rule"]


@pytest.mark.parametrize("name", ["random_forest", "neural_network"])
def test_training_is_independent_of_parallelism(spark, medium_data, monkeypatch, name):
    results = []
    for parallelism in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        results.append(
            JOBS[f"train_{name}"](spark, medium_data, settings=FAST_TRAINING_SETTINGS)
        )
    assert_same_rows(*results)


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_training_without_positive_labels_yields_valid_probabilities(
    spark, tmp_path, name
):
    readings = [samples.make_reading(n, rpm=100.0 * n) for n in range(12)]
    data_dir = samples.write_tables(
        tmp_path, readings=readings, holdout_readings=readings
    )
    scores = frame(
        JOBS[f"train_{name}"](spark, data_dir, settings=FAST_TRAINING_SETTINGS)
    )
    assert len(scores) == 12 and scores.probability.between(0, 1).all()
