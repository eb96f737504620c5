"""Per-shard training and inference for a dense network (see ``models.network``).

All weights and biases are stored in one flat vector. ``sizes`` lists the units per layer, from the
inputs to the single output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wearcast.kernels.vectors import to_matrix, to_vectors

MINI_BATCH_ROWS = 200

# Rows per scoring batch, small enough to keep the activations in the CPU cache.
SCORING_BATCH_ROWS = 96

# Adam's step size, decay rates and guard against division by zero (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-8

Layer = tuple[np.ndarray, np.ndarray]


class AdamState(NamedTuple):
    """Weights, first (``mean``) and second (``square``) gradient moments, and the step count."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: int


def unpack_layers(weights: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Return each layer's weight matrix and bias as views into the flat vector."""
    layers, start = [], 0
    for n_in, n_out in pairwise(sizes):
        block = weights[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def forward(
    layers: Sequence[Layer], features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run a forward pass and return each layer's input and the failure probability."""
    inputs = [features]
    for matrix, bias in layers[:-1]:
        activations = inputs[-1] @ matrix
        activations += bias
        # NumPy compares two arrays several times faster than an array and a scalar.
        inputs.append(
            np.maximum(activations, np.zeros_like(activations), out=activations)
        )
    matrix, bias = layers[-1]
    log_odds = (inputs[-1] @ matrix + bias).ravel()
    return inputs, np.exp(-np.logaddexp(0, -log_odds))


def gradient(
    layers: Sequence[Layer], features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the gradient of a mini-batch's summed log loss and L2 penalty, divided by its size."""
    inputs, probability = forward(layers, features)
    error, grads = (probability - labels)[:, None], []
    for (matrix, _), layer_input in zip(reversed(layers), reversed(inputs)):
        grads[:0] = [
            (layer_input.T @ error + penalty * matrix).ravel(),
            error.sum(axis=0),
        ]
        if layer_input is not features:
            error = error @ matrix.T
            error *= layer_input > 0
    return np.concatenate(grads) / len(features)


def adam_step(progress: AdamState, grad: np.ndarray, scratch: np.ndarray) -> AdamState:
    """Apply one Adam update, overwriting the arrays in ``progress`` and both ``scratch`` buffers.

    Allocating an array for each intermediate result would evict the layers from the CPU cache.
    """
    (weights, first_moment, second_moment, step), (update, denominator) = (
        progress,
        scratch,
    )
    step += 1
    moments = (
        (first_moment, grad, ADAM_BETA1),
        (second_moment, grad * grad, ADAM_BETA2),
    )
    for moment, latest, decay in moments:
        update[:] = latest
        update -= moment
        update *= 1 - decay
        moment += update
    np.sqrt(second_moment, out=denominator)
    denominator += EPSILON
    step_size = LEARNING_RATE * math.sqrt(1 - ADAM_BETA2**step) / (1 - ADAM_BETA1**step)
    np.multiply(step_size, first_moment, out=update)
    update /= denominator
    weights -= update
    return AdamState(weights, first_moment, second_moment, step)


def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one binary row, so Spark need not convert it on every epoch."""
    for batch in filter(len, batches):
        columns = (to_matrix(batch["features"]), batch["label"], batch["is_held_back"])
        yield pa.record_batch(
            {"packed": [np.column_stack(columns).astype(np.float32).tobytes()]}
        )


def train_shard(
    batches: Iterator[pa.RecordBatch],
    progress: AdamState,
    sizes: Sequence[int],
    penalty: float,
    passes: range,
) -> Iterator[pa.RecordBatch]:
    """Evaluate the weights on the shard's holdout rows, then train on the rest with Adam.

    ``batches`` come from ``pack_batches``. Each epoch number in ``passes`` seeds that epoch's row
    order. Yields one row per weight, with its ``AdamState`` and the shard's counts.
    """
    if not (
        packed := b"".join(
            blob for batch in batches for blob in batch["packed"].to_pylist()
        )
    ):
        return
    shard = np.frombuffer(packed, np.float32).reshape(-1, sizes[0] + 2)
    features = shard[:, :-2].copy()
    labels = shard[:, -2].copy()
    is_holdout = shard[:, -1] > 0
    _, probability = forward(
        unpack_layers(progress.weights, sizes), features[is_holdout]
    )
    n_correct = np.count_nonzero((probability >= 0.5) == labels[is_holdout])

    train_rows = np.flatnonzero(~is_holdout)
    mini_batches = (
        order[start : start + MINI_BATCH_ROWS]
        for order in (
            np.random.default_rng(epoch).permutation(train_rows) for epoch in passes
        )
        for start in range(0, len(order), MINI_BATCH_ROWS)
    )
    *vectors, step = progress
    progress = AdamState(*(vector.astype(float) for vector in vectors), step)
    scratch = np.empty((2, len(progress.weights)))
    rounded_weights = np.empty(len(progress.weights), np.float32)
    layers = unpack_layers(rounded_weights, sizes)
    for rows in mini_batches:
        # Round because the weights of dead units decay to subnormal floats, which are slow on CPUs.
        rounded_weights[:] = progress.weights.round(12, out=scratch[0])
        grad = gradient(layers, features.take(rows, axis=0), labels.take(rows), penalty)
        progress = adam_step(progress, grad, scratch)

    weights, first_moment, second_moment, step = progress
    counts = {
        "n_fitted": len(train_rows),
        "n_held_back": len(probability),
        "n_right": n_correct,
    }
    count_cols = {
        name: np.full(len(weights), n) for name, n in {"steps": step, **counts}.items()
    }
    state_cols = {"weights": weights, "mean": first_moment, "square": second_moment}
    yield pa.record_batch({"slot": np.arange(len(weights)), **state_cols, **count_cols})


def _iter_scoring_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + SCORING_BATCH_ROWS)
        for start in range(0, n_rows, SCORING_BATCH_ROWS)
    )


def _predict_probabilities(layers: Sequence[Layer], features: np.ndarray) -> np.ndarray:
    # Score a stack of single-row matrices, so a row's rounding does not depend on its batch.
    _, probability = forward(layers, features.reshape(len(features), 1, -1))
    return probability


def probability_function(
    weights: np.ndarray, sizes: Sequence[int]
) -> Callable[[pa.Array], pa.Array]:
    """Return an Arrow UDF body that maps feature vectors to failure probabilities."""
    layers = unpack_layers(weights.astype(float), sizes)

    def network_probability(vectors: pa.Array) -> pa.Array:
        features = to_matrix(vectors)
        probability = np.empty(len(vectors))
        for chunk in _iter_scoring_slices(len(features)):
            probability[chunk] = _predict_probabilities(layers, features[chunk])
        return pa.array(probability)

    return network_probability


def permuted_probability_function(
    weights: np.ndarray, sizes: Sequence[int]
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Like ``probability_function``, but replace each feature in turn with a donor row's value.

    The result is NaN for features where the donor has the same value.
    """
    layers = unpack_layers(weights.astype(float), sizes)

    def permuted_probabilities(vectors: pa.Array, donors: pa.Array) -> pa.Array:
        original = to_matrix(vectors)
        replacements = to_matrix(donors)
        swaps = np.argwhere(original != replacements)
        probs = np.full(original.shape, np.nan)
        for chunk in _iter_scoring_slices(len(swaps)):
            rows, cols = swaps[chunk].T
            features = original[rows].astype(float, copy=False)
            features[np.arange(len(rows)), cols] = replacements[rows, cols]
            probs[rows, cols] = _predict_probabilities(layers, features)
        return to_vectors(probs)

    return permuted_probabilities
