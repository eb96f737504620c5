"""A common interface to fit, apply, save and load every classifier type."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearcast.models.boosting import BoostedTrees, fit_binned_boosting
from wearcast.models.forest import fit_binned_forest
from wearcast.models.forest_table import ForestTable
from wearcast.models.linear import LinearModel
from wearcast.models.network import Network, fit_network
from wearcast.models.settings import MODEL_NAMES, TrainingSettings
from wearcast.models.spark_ml import SparkModel, fit_boosting, fit_forest, fit_logistic
from wearcast.models.training_set import TrainingSet
from wearcast.sources.outputs import read_json, write_json

_LOG = logging.getLogger(__name__)

# Minimum rows to train trees on packed bins instead of with Spark ML, using the same algorithm.
# Below this, the overhead of launching each pass exceeds the cost of reading the rows.
MIN_ROWS_FOR_BINNING = 100_000


def _fit_forest(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[ForestTable, dict]:
    use_binning = (
        train.counts.total >= MIN_ROWS_FOR_BINNING and settings.forest_depth > 0
    )
    return (fit_binned_forest if use_binning else fit_forest)(train, settings)


def _fit_boosting(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[BoostedTrees | SparkModel, dict]:
    use_binning = train.counts.total >= MIN_ROWS_FOR_BINNING
    return (fit_binned_boosting if use_binning else fit_boosting)(train, settings)


# Maps each model name to its fit function and model class.
_MODEL_REGISTRY = {
    "logistic_regression": (fit_logistic, LinearModel),
    "random_forest": (_fit_forest, ForestTable),
    "gradient_boosting": (_fit_boosting, SparkModel),
    "neural_network": (fit_network, Network),
}


@dataclass(frozen=True)
class Classifier:
    """A fitted model with a name from ``MODEL_NAMES``. ``details`` holds its training metadata."""

    name: str
    model: LinearModel | SparkModel | BoostedTrees | ForestTable | Network
    details: dict[str, Any]

    @classmethod
    def fit(
        cls, name: str, train: TrainingSet, settings: TrainingSettings
    ) -> Classifier:
        """Fit the named model on all rows of ``train`` and record the training time."""
        if name not in _MODEL_REGISTRY:
            raise ValueError(f"unknown model {name!r}; choose from {MODEL_NAMES}")
        fit_fn, _ = _MODEL_REGISTRY[name]
        start_time = time.perf_counter()
        model, details = fit_fn(train, settings)
        fit_stats = {
            "n_train": train.counts.total,
            "fit_seconds": time.perf_counter() - start_time,
        }
        _LOG.info("fitted %s on %d rows in %.1f s", name, *fit_stats.values())
        dataset_info = {
            "n_readings": train.original_counts.total,
            "class_balance": dict(zip("01", train.original_counts)),
            "resampling": settings.strategy,
        }
        return cls(name, model, {**fit_stats, **dataset_info, **details})

    @property
    def n_trees(self) -> int:
        return self.details.get("n_trees", 0)

    @property
    def training_facts(self) -> dict[str, Any]:
        """The reading count, class balance, resampling strategy and row count after resampling."""
        keys = ("n_readings", "class_balance", "resampling", "n_train")
        return {key: self.details.get(key) for key in keys}

    def score(self, df: DataFrame) -> DataFrame:
        """Add a failure ``probability`` column computed from ``features``."""
        return self.model.score(df)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and then ``model.json``, which marks it as complete."""
        self.model.save(spark, folder)
        write_json(
            spark, f"{folder}/model.json", {"model_name": self.name, **self.details}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a classifier written by ``save``."""
        details = read_json(spark, f"{folder}/model.json")
        name = details.pop("model_name")
        model_cls = (
            BoostedTrees
            if details.get("format") == "boosted_trees"
            else _MODEL_REGISTRY[name][1]
        )
        return cls(name, model_cls.load(spark, folder), details)
