"""Quantile binning of features. Tree learners need only the bin indices, not the raw values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from wearcast.kernels.vectors import to_matrix

# Number of rows processed at a time, sized to keep intermediate arrays in the CPU cache.
SLICE_ROWS = 12_000

# One shard: (shard id, bin indices of shape (n_features, n_rows), labels).
Block = tuple[int, np.ndarray, np.ndarray]


def quantile_cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return up to ``n_bins - 1`` equal-frequency cut points, midway between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    mid_ranks = counts.cumsum()[:-1] + counts[1:] / 2
    cut_indices = []
    for index, mid_rank in enumerate(mid_ranks):
        if mid_rank > (len(cut_indices) + 1) * len(values) / n_bins:
            cut_indices.append(index)
    return midpoints[cut_indices]


def _bin_dtype(cuts: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cuts)))


def bin_batches(
    batches: Iterator[pa.RecordBatch], cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed ``bins`` and ``labels`` per non-empty batch.

    A value equal to a cut point falls in the lower bin.
    """
    for batch in filter(len, batches):
        columns = to_matrix(batch["features"]).T
        bins = np.array(list(map(np.searchsorted, cuts, columns)), _bin_dtype(cuts))
        labels = batch["label"].to_numpy().astype(np.uint8)
        yield pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def join_batches(
    number: int, packed: Iterator[tuple[bytes, bytes]], cuts: Sequence[np.ndarray]
) -> Iterator[Block]:
    """Concatenate a shard's ``bin_batches`` output into one block; yield nothing if it is empty."""
    if packed := list(packed):
        bins = [
            np.frombuffer(buf, _bin_dtype(cuts)).reshape(len(cuts), -1)
            for buf, _ in packed
        ]
        labels = [np.frombuffer(buf, np.uint8) for _, buf in packed]
        yield number, np.hstack(bins), np.hstack(labels)


def iter_slices(n_rows: int) -> Iterator[slice]:
    """Iterate over consecutive slices of ``SLICE_ROWS`` rows that cover all ``n_rows``."""
    return (slice(start, start + SLICE_ROWS) for start in range(0, n_rows, SLICE_ROWS))


def make_rng(seed: int, *keys: int) -> np.random.Generator:
    """Create a random generator from ``seed`` and ``keys``, reproducible across task retries."""
    return np.random.default_rng([seed % 2**64, *keys])
