"""A small convolutional network over fixed-length windows of bytes."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16

EPOCHS = 4
MIN_STEPS = 600
BATCH_WINDOWS = 64
LEARNING_RATE = 0.02

_FILTER_INPUT_SIZE = max(FILTER_WIDTHS) * EMBEDDING_SIZE
# All filters share one matrix. Narrower filters are zero-padded to the maximum width.
_WIDTHS = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
_FILTER_MASK = np.arange(_FILTER_INPUT_SIZE)[:, None] < _WIDTHS * EMBEDDING_SIZE


class ByteNetwork(NamedTuple):
    """Byte embeddings, filters of several widths, max pooling with ReLU, and a softmax layer."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, indexed by position and then by window."""
        embedded = np.take(self.embedding, windows, axis=0).reshape(len(windows), -1)
        spans = sliding_window_view(embedded, _FILTER_INPUT_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(spans.swapaxes(0, 1))
        return patches, (
            patches.reshape(-1, _FILTER_INPUT_SIZE) @ self.filters
        ).reshape(*patches.shape[:2], -1)

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's pooled features and log-probabilities."""
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        return pooled, logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log-probabilities with shape (n_windows, n_classes).

        Small batches keep the working set in the CPU cache.
        """
        batches = np.split(windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS))
        return np.vstack(
            [self._classify(self._convolve(batch)[1])[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradient of the mean cross-entropy with respect to each parameter."""
        patches, feature_maps = self._convolve(windows)
        pooled, log_probabilities = self._classify(feature_maps)
        row = np.arange(len(windows))
        grad_logits = np.exp(log_probabilities)
        grad_logits[row, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)

        # Max pooling backpropagates each filter's gradient only to its argmax position.
        max_idx = feature_maps.argmax(axis=0)
        grad_filters = np.einsum(
            "wfs,wf->sf", patches[max_idx, row[:, None]], grad_pooled
        )
        byte_ids = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1)[
            row[:, None], max_idx
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.column_stack(
                [np.bincount(byte_ids, column, 256) for column in grad_embedded.T]
            ),
            grad_filters * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def init_network(n_classes: int, rng: np.random.Generator) -> ByteNetwork:
    """Initialize a network with random weights and zero biases."""
    n_filters = _FILTER_MASK.shape[1]
    parameters = (
        rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        rng.normal(0, _FILTER_INPUT_SIZE**-0.5, (_FILTER_INPUT_SIZE, n_filters))
        * _FILTER_MASK,
        np.zeros(n_filters),
        rng.normal(0, n_filters**-0.5, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in parameters))


def train(windows: np.ndarray, labels: np.ndarray, seed: int) -> ByteNetwork:
    """Fit a network with Adam, linear learning rate decay and class-balanced sampling.

    ``labels`` are zero-based class indices.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), rng)
    n_steps = max(MIN_STEPS, math.ceil(EPOCHS * len(windows) / BATCH_WINDOWS))
    weights = 1 / class_counts[labels]
    batches = rng.choice(
        len(windows), (n_steps, BATCH_WINDOWS), p=weights / weights.sum()
    )
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step, batch in enumerate(batches, start=1):
        lr = (
            LEARNING_RATE
            * (1 - step / n_steps)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
