"""Binned training data for large-scale tree learners: one byte per feature, one block per shard.

Spark ML stores several objects per row and iterates over them in every pass. With packed blocks,
a pass takes only a few vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from wearcast.columns import LABEL
from wearcast.functions.randomness import random_fraction
from wearcast.kernels.bins import bin_batches, join_batches, quantile_cuts
from wearcast.kernels.vectors import to_matrix
from wearcast.models.settings import TrainingSettings
from wearcast.models.training_set import TrainingSet
from wearcast.operators.resampling import ROW_ID_COLUMNS

# Rows sampled to compute bin boundaries. As in Spark ML, the squared bin count is used if larger.
CUT_SAMPLE_ROWS = 10_000


def find_split_thresholds(
    train: TrainingSet, settings: TrainingSettings
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature."""
    fraction = max(CUT_SAMPLE_ROWS, settings.tree_bins**2) / train.counts.total
    sample_df = train.rows.where(
        random_fraction("cuts", settings.seed, *ROW_ID_COLUMNS) < fraction
    )
    feature_matrix = to_matrix(sample_df.select("features").toArrow()["features"])
    return [quantile_cuts(values, settings.tree_bins) for values in feature_matrix.T]


def build_binned_blocks(sharded_df: DataFrame, cuts: list[np.ndarray]) -> RDD:
    """Bin all rows and pack them into one ``kernels.bins.Block`` per shard."""
    input_df = sharded_df.select("features", LABEL)
    packed_df = input_df.mapInArrow(
        partial(bin_batches, cuts=cuts), "bins binary, labels binary"
    )
    return packed_df.rdd.mapPartitionsWithIndex(partial(join_batches, cuts=cuts))


class CachedRDDChain:
    """A sequence of cached RDDs. Lost blocks are recomputed from their lineage."""

    def __init__(self) -> None:
        self._cached: list[RDD] = []

    def add(self, blocks: RDD) -> RDD:
        """Persist ``blocks`` and append it to the chain."""
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return blocks

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the ``keep`` most recent RDDs."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


@contextmanager
def generations() -> Iterator[CachedRDDChain]:
    """Yield a ``CachedRDDChain`` and unpersist all of its RDDs on exit."""
    chain = CachedRDDChain()
    try:
        yield chain
    finally:
        chain.release()
