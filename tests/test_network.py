"""Tests for the dense neural network and its data-parallel training."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.support import FAST_TRAINING_SETTINGS, f1_score, frame
from wearcast.kernels import network as kernel
from wearcast.kernels.network import (
    unpack_layers,
    forward,
    gradient,
    probability_function,
)
from wearcast.kernels.vectors import to_vectors
from wearcast.models.network import Network, _check_and_train, fit_network
from wearcast.models.settings import DEFAULT_TRAINING
from wearcast.models.training_set import TrainingSet


@pytest.fixture(scope="module")
def chessboard(spark) -> TrainingSet:
    """Return an XOR-style training set whose two classes are not linearly separable."""
    points = np.random.default_rng(3).normal(size=(4000, 2))
    labels = (points.prod(axis=1) > 0).astype(np.int32)
    table = pa.table(
        {"reading_id": range(4000), "label": labels, "features": to_vectors(points)}
    )
    stored_df = spark.createDataFrame(table).selectExpr("*", "0 AS draw")
    return TrainingSet.from_stored(stored_df, ["x", "y"], seed=1)


def test_gradient_matches_finite_differences_of_regularised_loss():
    sizes = (3, 5, 4, 1)
    l2_penalty = 0.3
    rng = np.random.default_rng(4)
    weights = Network.untrained(sizes, seed=1).weights.astype(float)
    points = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)

    def loss(weights: np.ndarray) -> float:
        layers = unpack_layers(weights, sizes)
        _, probability = forward(layers, points)
        log_loss = -np.log(np.where(labels, probability, 1 - probability)).sum()
        return (
            log_loss + l2_penalty / 2 * sum((matrix**2).sum() for matrix, _ in layers)
        ) / 20

    deltas = 1e-6 * np.eye(len(weights))
    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    analytic_grad = gradient(unpack_layers(weights, sizes), points, labels, l2_penalty)
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-8)


def test_probability_is_finite_and_independent_of_batch_size():
    network = Network.untrained((21, 128, 64, 32, 1), seed=1)
    score = probability_function(network.weights, network.sizes)
    points = np.random.default_rng(5).normal(size=(103, 21))
    points[:5] *= 1e9
    batch_scores = score(to_vectors(points)).to_pylist()
    assert batch_scores == [
        score(to_vectors(point[None]))[0].as_py() for point in points
    ]
    assert all(0 <= probability <= 1 for probability in batch_scores)


def test_shard_averaging_learns_nonlinear_boundary_and_stops_early(chessboard):
    network, details = fit_network(chessboard, DEFAULT_TRAINING)
    scores = frame(network.score(chessboard.rows))
    assert chessboard.rows.rdd.getNumPartitions() > 1
    assert f1_score(scores.label, scores.probability) > 0.97
    assert details["validation_accuracy"] > 0.97 and details["passes"] < 300


def test_training_without_validation_runs_all_epochs_and_is_deterministic(chessboard):
    settings = replace(
        FAST_TRAINING_SETTINGS, network_validation_share=0.0, network_passes=17
    )
    (first, details), (second, _) = (
        fit_network(chessboard, settings) for _ in range(2)
    )
    assert (details["passes"], details["validation_accuracy"]) == (17, None)
    assert np.array_equal(first.weights, second.weights)


def test_training_reads_binary_shards_and_runs_no_extra_epochs(chessboard, monkeypatch):
    epochs_run, dtypes = [], set()

    def spy_check_and_train(shards, progress, sizes, penalty, epochs):
        epochs_run.extend(epochs)
        dtypes.update(dtype for _, dtype in shards.dtypes)
        return _check_and_train(shards, progress, sizes, penalty, epochs)

    monkeypatch.setattr("wearcast.models.network._check_and_train", spy_check_and_train)
    _, details = fit_network(chessboard, DEFAULT_TRAINING)
    assert epochs_run == list(range(details["passes"])) and dtypes == {"binary"}


def test_adam_step_updates_in_place_and_matches_reference_exactly():
    weights, mean, rms, grad = np.random.default_rng(6).normal(size=(4, 50))
    mean_sq, grad = rms * rms, grad.astype(np.float32)
    before = kernel.AdamState(weights.copy(), mean.copy(), mean_sq.copy(), steps=2)
    after = kernel.adam_step(before, grad, np.empty((2, 50)))

    mean += (1 - 0.9) * (grad - mean)
    mean_sq += (1 - 0.999) * (grad * grad - mean_sq)
    weights -= (
        0.001 * np.sqrt(1 - 0.999**3) / (1 - 0.9**3) * mean / (np.sqrt(mean_sq) + 1e-8)
    )
    assert np.array_equal(after[:3], [weights, mean, mean_sq]) and after.steps == 3
    assert all(new is old for new, old in zip(after[:3], before))


def test_scoring_does_not_allocate_full_batch_activations():
    network = Network.untrained((21, 128, 64, 32, 1), seed=1)
    score = probability_function(network.weights, network.sizes)
    batch = to_vectors(np.random.default_rng(7).normal(size=(10_000, 21)))
    tracemalloc.start()
    try:
        assert len(score(batch)) == 10_000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes
