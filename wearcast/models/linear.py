"""A fitted logistic regression, stored as plain coefficients and scored with a column expression."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.common import array_literal, with_pushdown_barrier
from wearcast.operators.importance import Scorer
from wearcast.sources.outputs import read_json, write_json


@dataclass(frozen=True)
class LinearModel(Scorer):
    """Models failure log-odds as ``intercept`` plus the dot product of features and coefficients."""

    intercept: float
    coefficients: list[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a failure ``probability`` column computed from ``features``."""
        coefficients = array_literal(self.coefficients, "double")
        terms = F.zip_with("features", coefficients, lambda value, coef: value * coef)
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        # Higher-order functions skip codegen; without the barrier, inlined features would too.
        features_df = df.withColumn(
            "features", with_pushdown_barrier(F.col("features"))
        )
        return features_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``coefficients.json`` into ``folder``."""
        write_json(spark, f"{folder}/coefficients.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load a model written by ``save``, with no loss of precision."""
        return cls(**read_json(spark, f"{folder}/coefficients.json"))
