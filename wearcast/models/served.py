"""The served model: its features, feature importances, classifier and decision threshold."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.decisions import SERVICE_THRESHOLD, decision_columns
from wearcast.models.classifier import Classifier
from wearcast.models.forest_table import ForestTable
from wearcast.operators.preprocess import ModelInput, Preprocessor, with_features
from wearcast.sources.outputs import MissingArtifactError, exists, read_json
from wearcast.sources.tables import read_table

TOP_FACTORS = 5

# Optional training metadata file stored alongside a release's tables.
RELEASE_METADATA_FILE = "release.json"

# The response columns added by ``ServedModel.answer``.
RESPONSE_COLUMNS = (
    "prediction",
    "verdict",
    "probability_failure",
    "risk_level",
    "threshold_used",
    "top_risk_factors",
    "recommendation",
    "scored_at",
)


@dataclass(frozen=True)
class ServedInputs:
    """A model's input features and their importances as recorded at release."""

    preprocessor: Preprocessor
    importance: dict[str, float]

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str) -> ServedInputs:
        """Read ``served_features``, which has one row per feature."""
        features_df = read_table(spark, data_dir, "served_features")
        rows = sorted(features_df.collect(), key=lambda row: row.slot)
        if not rows:
            raise MissingArtifactError("the served model has no inputs")
        inputs = tuple(
            ModelInput(r.feature, r.fill_value, r.center, r.spread) for r in rows
        )
        return cls(Preprocessor(inputs), {row.feature: row.importance for row in rows})

    @property
    def top_features(self) -> list[str]:
        """The most important features, with ties broken by name."""
        ranked = sorted(
            self.importance, key=lambda name: (-self.importance[name], name)
        )
        return ranked[:TOP_FACTORS]

    def of_readings(self, readings_df: DataFrame) -> DataFrame:
        """Add ``features`` using the training-time logic."""
        return self.preprocessor.transform(with_features(readings_df))

    def of_requests(self, requests_df: DataFrame) -> DataFrame:
        """Add ``features`` using the serving logic: vibration is divided by 1 if rpm is missing."""
        return self.preprocessor.transform(
            with_features(requests_df, missing_rpm_is_one=True)
        )

    def risk_factors(self) -> Column:
        """Build an array column of the ``top_features`` and their values in each row.

        Every row lists the same features, because importance is global rather than per prediction.
        """
        feature_names = self.preprocessor.feature_names
        factors = (
            F.struct(
                F.lit(rank).alias("factor_rank"),
                F.lit(name).alias("feature"),
                F.round(F.lit(self.importance[name]), 4).alias("importance"),
                F.expr(
                    f"round(features[{feature_names.index(name)}], 3) AS served_value"
                ),
            )
            for rank, name in enumerate(self.top_features, start=1)
        )
        return F.array(*factors)


@dataclass(frozen=True)
class ServedModel:
    """The inputs, classifier and decision threshold needed for scoring."""

    inputs: ServedInputs
    classifier: Classifier
    threshold: float

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ServedModel:
        """Load the released forest from ``served_features`` and ``served_trees``."""
        inputs = ServedInputs.from_table(spark, data_dir)
        trees_df = read_table(spark, data_dir, "served_trees")
        forest = ForestTable(trees_df, inputs.preprocessor.feature_names)
        metadata_path = f"{data_dir}/{RELEASE_METADATA_FILE}"
        metadata = (
            read_json(spark, metadata_path) if exists(spark, metadata_path) else {}
        )
        classifier = Classifier(
            "random_forest", forest, {**metadata, "n_trees": forest.n_trees}
        )
        return cls(inputs, classifier, SERVICE_THRESHOLD)

    @classmethod
    def from_selection(cls, spark: SparkSession, folder: str) -> ServedModel:
        """Load the best model from a ``train_and_select_model`` run, with its recall threshold."""
        results = read_json(spark, f"{folder}/results.json")
        model_dir = f"{folder}/best_model"
        inputs = ServedInputs(
            Preprocessor.load(spark, model_dir), results["feature_importance"]
        )
        return cls(
            inputs, Classifier.load(spark, model_dir), results["recall_threshold"]
        )

    def score_readings(self, readings_df: DataFrame) -> DataFrame:
        """Add ``probability`` and the ``decision_columns`` to readings without validating them."""
        scored_df = self.classifier.score(self.inputs.of_readings(readings_df))
        return scored_df.withColumns(decision_columns(self.threshold))

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Score request records and add all response columns."""
        return self.classifier.score(self.inputs.of_requests(requests_df)).withColumns(
            {
                **decision_columns(self.threshold),
                "top_risk_factors": self.inputs.risk_factors(),
                "scored_at": F.current_timestamp(),
            }
        )


def load_served_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> ServedModel:
    """Load the served model, optionally overriding its decision threshold.

    Defaults to the forest tables in ``data_dir``. ``model_dir`` may point to the output of
    ``release_forest`` or ``train_and_select_model`` instead.
    """
    if model_dir and exists(spark, f"{model_dir}/best_model"):
        model = ServedModel.from_selection(spark, model_dir)
    else:
        model = ServedModel.from_tables(spark, model_dir or data_dir)
    return model if threshold is None else replace(model, threshold=threshold)
