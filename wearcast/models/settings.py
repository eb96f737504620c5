"""The four classifier types and their hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

from wearcast.functions.randomness import DEFAULT_SEED
from wearcast.operators.splitting import N_FOLDS

# Ordered by increasing complexity. Model selection breaks ties by choosing the earlier model.
MODEL_NAMES = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "neural_network",
)


@dataclass(frozen=True)
class TrainingSettings:
    """The configuration that, together with the data, determines the result of a training run."""

    seed: int = DEFAULT_SEED
    strategy: str = "smote"
    n_folds: int = N_FOLDS
    # Whether logistic regression and the random forest use balanced class weights.
    class_weights: bool = True

    logistic_inverse_penalty: float = 1.0
    logistic_iterations: int = 1000
    logistic_tolerance: float = 1e-6

    # Number of quantile bins per feature used to find tree splits.
    tree_bins: int = 32

    forest_trees: int = 200
    forest_depth: int = 15
    forest_leaf_rows: int = 5

    boosting_trees: int = 200
    boosting_depth: int = 5
    boosting_learning_rate: float = 0.1
    boosting_row_share: float = 0.8

    network_layers: tuple[int, ...] = (128, 64, 32)
    network_penalty: float = 0.001
    network_passes: int = 300
    network_passes_per_average: int = 2
    network_validation_share: float = 0.1


DEFAULT_TRAINING = TrainingSettings()
