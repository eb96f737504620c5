"""A dense neural network with ReLU activations, trained by data-parallel Adam with an L2 penalty.

Spark ML's MLP lacks ReLU, Adam and L2 regularization, and takes only one step per epoch. Here each
partition runs mini-batch updates from the same starting weights, and the results are averaged in a
shuffle (local SGD; McMahan et al., 2017). Only the weights and Adam's moments are transferred, so
the shuffle size depends on the layer sizes, not on the row count.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import LABEL
from wearcast.functions.randomness import random_fraction
from wearcast.kernels.network import (
    AdamState,
    pack_batches,
    probability_function,
    permuted_probability_function,
    train_shard,
)
from wearcast.models.settings import TrainingSettings
from wearcast.models.training_set import TrainingSet
from wearcast.operators.importance import Scorer
from wearcast.operators.resampling import ROW_ID_COLUMNS
from wearcast.runtime import cached
from wearcast.sources.outputs import read_json, write_json

# Stop when validation accuracy has not improved by MIN_ACCURACY_GAIN for this many epochs.
EARLY_STOPPING_PATIENCE = 10
MIN_ACCURACY_GAIN = 1e-4

_LOG = logging.getLogger(__name__)

_SHARD_RESULT_SCHEMA = (
    "slot bigint, weights double, mean double, square double, steps bigint, "
    "n_fitted bigint, n_held_back bigint, n_right bigint"
)


@dataclass(frozen=True, eq=False)
class Network(Scorer):
    """A network's layer sizes and flattened weights, in the layout used by ``kernels.network``."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, sizes: tuple[int, ...], seed: int) -> Network:
        """Create a network with Glorot uniform initialization (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed)
        layer_weights = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) * math.sqrt(6 / (n_in + n_out))
            for n_in, n_out in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(layer_weights, dtype=np.float32))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a failure ``probability`` column computed from ``features``."""
        probability_udf = F.arrow_udf(
            probability_function(self.weights, self.sizes), "double"
        )
        return df.withColumn("probability", probability_udf("features"))

    def score_swaps(self, pairs_df: DataFrame) -> DataFrame:
        """Score feature swaps, passing each pair to the network once instead of once per slot."""
        predict_fn = permuted_probability_function(self.weights, self.sizes)
        probs = F.arrow_udf(predict_fn, "array<double>")("features", "donor")
        exploded_df = pairs_df.select(
            "*", F.posexplode_outer(probs).alias("slot", "probability")
        )
        return exploded_df.where("features[slot] != donor[slot]")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``network.json`` into ``folder``."""
        content = {"sizes": self.sizes, "weights": self.weights.tolist()}
        write_json(spark, f"{folder}/network.json", content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Network:
        """Load a model written by ``save``, with no loss of precision."""
        content = read_json(spark, f"{folder}/network.json")
        return cls(tuple(content["sizes"]), np.array(content["weights"], np.float32))


def _check_and_train(
    packed_df: DataFrame,
    progress: AdamState,
    sizes: tuple[int, ...],
    penalty: float,
    passes: range,
) -> tuple[float | None, AdamState]:
    """Return the current validation accuracy and the optimizer state after ``passes``, in one job."""
    train_fn = partial(
        train_shard, progress=progress, sizes=sizes, penalty=penalty, passes=passes
    )
    state_cols = ("weights", "mean", "square")
    # Casting to float32 masks differences caused by summation order, keeping training reproducible.
    averaged = (
        packed_df.mapInArrow(train_fn, _SHARD_RESULT_SCHEMA)
        .groupBy("slot")
        .agg(
            *(
                F.expr(f"float(sum({c} * n_fitted) / sum(n_fitted)) AS {c}")
                for c in state_cols
            ),
            F.max("steps").alias("steps"),
            F.expr("try_divide(sum(n_right), sum(n_held_back)) AS accuracy"),
        )
        .toArrow()
        .sort_by("slot")
    )
    next_state = AdamState(
        *(averaged[c].to_numpy() for c in state_cols), averaged["steps"][0].as_py()
    )
    return averaged["accuracy"][0].as_py(), next_state


def fit_network(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[Network, dict[str, Any]]:
    """Train with early stopping on validation accuracy, and keep the best weights.

    If the validation set is empty, all epochs run and the final weights are kept.
    """
    validation_fraction = settings.network_validation_share
    is_validation = (
        random_fraction("held back", settings.seed, *ROW_ID_COLUMNS)
        < validation_fraction
    )
    sizes = (len(train.feature_names), *settings.network_layers, 1)
    best_model = Network.untrained(sizes, settings.seed)
    state = AdamState(
        best_model.weights, *np.zeros((2, len(best_model.weights))), steps=0
    )
    best_accuracy = None
    epoch = 0
    last_improved_epoch = 0
    epochs_per_round = settings.network_passes_per_average
    penalty = settings.network_penalty

    labeled_df = train.rows.select(
        "features", LABEL, is_validation.alias("is_held_back")
    )
    with cached(labeled_df.mapInArrow(pack_batches, "packed binary")) as packed_df:
        while True:
            round_epochs = range(
                epoch, min(epoch + epochs_per_round, settings.network_passes)
            )
            # If this check could trigger early stopping, only validate, to avoid wasted epochs.
            eager_epochs = (
                round_epochs
                if epoch - last_improved_epoch < EARLY_STOPPING_PATIENCE
                else range(0)
            )
            accuracy, next_state = _check_and_train(
                packed_df, state, sizes, penalty, eager_epochs
            )
            _LOG.info("network after %d passes: held-back accuracy %s", epoch, accuracy)
            gain = math.inf if best_accuracy is None else accuracy - best_accuracy
            if gain > 0:
                best_model, best_accuracy = Network(sizes, state.weights), accuracy
            if gain >= MIN_ACCURACY_GAIN:
                last_improved_epoch = epoch
            if (
                not round_epochs
                or epoch - last_improved_epoch >= EARLY_STOPPING_PATIENCE
            ):
                break
            if not eager_epochs:
                _, next_state = _check_and_train(
                    packed_df, state, sizes, penalty, round_epochs
                )
            state, epoch = next_state, round_epochs.stop

    return best_model, {
        "activation": "relu",
        "solver": "adam, with the weights of the shards averaged",
        "penalty": f"L2 {settings.network_penalty}",
        "stopping_rule": (
            f"accuracy on {validation_fraction:.0%} of the rows gains less than {MIN_ACCURACY_GAIN} "
            f"in {EARLY_STOPPING_PATIENCE} passes"
        ),
        "passes": epoch,
        "passes_per_average": epochs_per_round,
        "validation_accuracy": best_accuracy,
    }
