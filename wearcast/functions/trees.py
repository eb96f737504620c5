"""Decision trees as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wearcast.kernels.trees import (
    Trees,
    leaf_value_function,
    permuted_leaf_value_function,
)


class BroadcastTrees:
    """A tree ensemble broadcast to all executors. The caller must ensure it is small enough.

    Scoring uses Arrow UDFs because Spark cannot compile thousands of nested conditions.
    """

    def __init__(self, spark: SparkSession, trees: Trees):
        self._shared = spark.sparkContext.broadcast(tuple(trees))

    def leaf_value_sum(self, features: Column | str) -> Column:
        """Return the sum of a feature vector's leaf values across all trees."""
        return F.arrow_udf(leaf_value_function(self._shared), "double")(features)

    def swapped_values(self, features: Column | str, donor: Column | str) -> Column:
        """Return one leaf value sum per feature, with that feature's value taken from ``donor``.

        An element is NaN where the swap is a no-op.
        """
        return F.arrow_udf(permuted_leaf_value_function(self._shared), "array<double>")(
            features, donor
        )
