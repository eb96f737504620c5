"""Tests for training data layout and fit scheduling, which determine training cost at scale."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from tests import support
from wearcast.models import spark_ml, training_set


@pytest.fixture(scope="module")
def stored(spark):
    features = "array(sin(id), cos(3 * id), id % 2, 1 - id % 2) AS features"
    columns = ("id AS reading_id", "-id AS draw", "int(sin(id) > 0) AS label", features)
    return spark.range(0, 200, 1, 2).selectExpr(*columns)


@pytest.fixture(scope="module")
def train(stored):
    return training_set.TrainingSet.from_stored(
        stored, ["x", "y", "odd", "even"], seed=1
    )


def test_projection_drops_zero_variance_axis_without_array_slicing(train):
    projected_df, axes = spark_ml._project_onto_principal_axes(
        spark_ml._instances(train, 100), 4
    )
    assert axes.shape == (4, 3) and "slice(" not in support.physical_plan(projected_df)
    vectors = [row[spark_ml.VECTOR].toArray() for row in projected_df.collect()]
    assert np.allclose(
        vectors, support.stack_vectors(support.frame(train.rows).features) @ axes
    )


def test_shard_sort_key_is_not_shuffled(stored, monkeypatch):
    monkeypatch.setattr(training_set, "materialize", lambda df: df)
    shards = training_set._shard_rows(stored, 200, seed=1)
    assert support.shuffled_columns(shards) == [set(stored.columns)]


def test_fits_run_concurrently_only_when_cores_are_idle(train, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(training_set, "MAX_SHARD_ROWS", train.counts.total // 2)
    barrier = threading.Barrier(5, timeout=20)
    assert sorted(training_set.run_fits(train.rows, [barrier.wait] * 5)) == list(
        range(5)
    )
    monkeypatch.setattr(training_set, "MAX_SHARD_ROWS", train.counts.total // 20)
    assert len(set(training_set.run_fits(train.rows, [threading.get_ident] * 5))) == 1
