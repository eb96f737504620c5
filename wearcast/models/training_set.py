"""Training data, shuffled into even partitions (shards) and materialized once for all fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import LABEL
from wearcast.functions.randomness import random_key
from wearcast.models.settings import TrainingSettings
from wearcast.operators.preprocess import Preprocessor
from wearcast.operators.resampling import ROW_ID_COLUMNS, rebalance, rebalanced_size
from wearcast.operators.splitting import ClassCounts, class_counts
from wearcast.runtime import run_concurrently, materialize

# The shard count depends only on the row count, so fits are reproducible on any cluster. Small
# shards are added until there are SMALL_SHARDS of them; they then grow up to MAX_SHARD_ROWS.
MIN_SHARDS = 2
SMALL_SHARDS = 8
MIN_SHARD_ROWS = 8_000
MAX_SHARD_ROWS = 500_000

# Maximum number of full-size shards per core across concurrent fits.
SHARDS_PER_CORE = 6


@dataclass(frozen=True)
class TrainingSet:
    """Training ``rows`` with row ID columns, a label and ``features`` in ``feature_names`` order.

    Partition and sort keys depend only on the row itself. Every shard is therefore an unbiased
    sample, and fits are reproducible regardless of input partitioning or skew.
    ``original_counts`` holds the class counts before rebalancing.
    """

    rows: DataFrame
    counts: ClassCounts
    feature_names: Sequence[str]
    original_counts: ClassCounts

    @classmethod
    def from_stored(
        cls,
        stored: DataFrame,
        feature_names: Sequence[str],
        seed: int,
        original_counts: ClassCounts | None = None,
    ) -> TrainingSet:
        """Build a training set from the saved output of ``resampling.rebalance``."""
        counts = class_counts(stored)
        rows = _shard_rows(stored, counts.total, seed)
        return cls(rows, counts, feature_names, original_counts or counts)

    @classmethod
    def from_features(
        cls, features: DataFrame, preprocessor: Preprocessor, settings: TrainingSettings
    ) -> TrainingSet:
        """Preprocess readings, rebalance them with the configured strategy and shard them."""
        original_counts = class_counts(features)
        vectors = preprocessor.transform(features)
        balanced = rebalance(vectors, settings.strategy, settings.seed, original_counts)
        rows = _shard_rows(
            balanced, rebalanced_size(original_counts, settings.strategy), settings.seed
        )
        return cls(
            rows, class_counts(rows), preprocessor.feature_names, original_counts
        )

    def where(self, condition: Column) -> TrainingSet:
        """Return a filtered subset, such as all folds but one, without copying data."""
        rows = self.rows.where(condition)
        return replace(self, rows=rows, counts=class_counts(rows))

    def in_shards_of(self, min_rows: int) -> DataFrame:
        """Return the rows with small shards coalesced, for estimators with high task overhead."""
        return self.rows.coalesce(_n_shards(self.counts.total, min_rows))


def _n_shards(n_rows: int, min_rows: int) -> int:
    n_small_shards = min(SMALL_SHARDS, n_rows // min_rows)
    return max(MIN_SHARDS, n_small_shards, math.ceil(n_rows / MAX_SHARD_ROWS))


def _shard_rows(rows: DataFrame, n_rows: int, seed: int) -> DataFrame:
    if not n_rows:
        raise ValueError("cannot fit a model on an empty training set")
    partition_key = random_key("shards", seed, *ROW_ID_COLUMNS)
    # Trees train faster when rows with similar decision paths are adjacent.
    shuffled = (
        rows.repartition(_n_shards(n_rows, MIN_SHARD_ROWS), partition_key)
        .withColumn("signs", F.expr("transform(features, x -> x > 0)"))
        .sortWithinPartitions(LABEL, "signs", partition_key)
    )
    return materialize(shuffled.drop("signs"))


def run_fits[T](rows: DataFrame, fits: Sequence[Callable[[], T]]) -> list[T]:
    """Run several fits on ``rows``, with concurrency limited by ``SHARDS_PER_CORE``.

    Fits with few shards per core leave cores idle during and between passes, so they run
    concurrently. A larger fit saturates the cores and their caches, so those run sequentially.
    """
    spark = rows.sparkSession
    row_capacity = (
        spark.sparkContext.defaultParallelism * SHARDS_PER_CORE * MAX_SHARD_ROWS
    )
    return run_concurrently(
        spark, fits, at_once=max(1, row_capacity // max(1, rows.count()))
    )
