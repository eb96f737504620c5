"""Spark ML classifiers: logistic regression, random forest and gradient boosting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import LABEL
from wearcast.models.forest_table import ForestTable
from wearcast.models.linear import LinearModel
from wearcast.models.settings import TrainingSettings
from wearcast.models.training_set import TrainingSet
from wearcast.operators.importance import Scorer
from wearcast.operators.resampling import with_class_weights
from wearcast.runtime import run_concurrently, materialize, union_all
from wearcast.sources.outputs import read_required_parquet, scratch_folder

# Column that holds ``features`` as a Spark ML vector.
VECTOR = "vector"

# Minimum rows per task for each estimator. Every pass has a fixed per-task overhead (for trees,
# one histogram per node), and it takes this many rows to amortize it.
LOGISTIC_TASK_ROWS = 80_000
FOREST_TASK_ROWS = 250_000
BOOSTING_TASK_ROWS = 20_000

# The linear model applies PCA to this many features and passes any remaining one-hot features
# through, so the covariance matrix stays small regardless of categorical cardinality.
ROTATED_INPUTS = 128
# A column's one-hot features sum to one, which leaves a component with only floating-point noise.
_NO_VARIANCE = 1e-12
# Gives a probability of exactly 0 or 1 and, unlike infinity, is JSON-serializable.
_CERTAIN_LOG_ODDS = 1000.0

# A forest is trained as concurrent batches of trees. Between passes over the data, Spark ML plans
# the next tree level in a single thread; the other batches keep the cores busy in the meantime.
GROVES = 4

# Spark ML caches a bootstrap count and several node IDs per (row, tree) pair. Large datasets
# therefore use smaller tree batches, with a minimum size to amortize the cost of binning the rows.
MAX_GROVE_PAIRS = 25_000_000
MIN_GROVE_TREES = 10

# Spark ML adds the partition index to the seed, so tree batch seeds must be far apart.
_GROVE_SEED_STRIDE = 10_000_000

# Label metadata that declares two classes, even if only one occurs, so Spark ML can skip a scan.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class SparkModel(Scorer):
    """A fitted Spark ML classifier."""

    fitted: Model

    def __post_init__(self) -> None:
        self.fitted.setRawPredictionCol("").setPredictionCol("")

    def score(self, vectors: DataFrame) -> DataFrame:
        """Add the failure ``probability`` to a DataFrame with a ``features`` column."""
        scored = self.fitted.transform(
            vectors.withColumn(VECTOR, array_to_vector("features"))
        )
        failure_probability = vector_to_array(F.col("probability"))[1]
        return scored.withColumn("probability", failure_probability).drop(VECTOR)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to ``<folder>/spark_ml`` as a ``PipelineModel``, which records the model class."""
        PipelineModel([self.fitted]).write().overwrite().save(f"{folder}/spark_ml")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SparkModel:
        """Load a model written by ``save``."""
        return cls(*PipelineModel.load(f"{folder}/spark_ml").stages)


def _instances(
    train: TrainingSet, min_task_rows: int, weighted: bool = False
) -> DataFrame:
    """Select label, weight and vector. If ``weighted``, both classes get the same total weight."""
    df = train.in_shards_of(min_task_rows).withColumn("weight", F.lit(1.0))
    if weighted:
        df = with_class_weights(df, train.counts)
    label = F.col(LABEL).alias(LABEL, metadata=_BINARY_LABEL)
    return df.select(label, "weight", array_to_vector("features").alias(VECTOR))


def _slice_vector(
    rows: DataFrame, name: str, input_col: str, indices: range
) -> DataFrame:
    return VectorSlicer(
        inputCol=input_col, outputCol=name, indices=list(indices)
    ).transform(rows)


def _project_onto_principal_axes(
    instances: DataFrame, n_inputs: int
) -> tuple[DataFrame, np.ndarray]:
    """Apply PCA to the leading features; return the rows and the components as matrix columns.

    Features stay in Spark ML's vector type, since every conversion to an array boxes each element.
    """
    n_pca_inputs = min(n_inputs, ROTATED_INPUTS)
    passthrough_indices = range(n_pca_inputs, n_inputs)
    if passthrough_indices:
        df = _slice_vector(instances, "leading", VECTOR, range(n_pca_inputs))
        df = _slice_vector(df, "others", VECTOR, passthrough_indices).drop(VECTOR)
    else:
        df = instances.withColumnRenamed(VECTOR, "leading")
    pca = PCA(k=n_pca_inputs, inputCol="leading", outputCol="turned").fit(df)
    n_components = max(int(np.sum(pca.explainedVariance.toArray() > _NO_VARIANCE)), 1)
    df = _slice_vector(pca.transform(df), "on_axes", "turned", range(n_components))
    if passthrough_indices:
        df = VectorAssembler(
            inputCols=["on_axes", "others"], outputCol=VECTOR
        ).transform(df)
    else:
        df = df.withColumnRenamed("on_axes", VECTOR)
    return df, pca.pc.toArray()[:, :n_components]


def fit_logistic(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[LinearModel, dict[str, Any]]:
    """Fit an L2-regularized logistic regression.

    Spark ML averages the loss, so C is scaled by the row count. A PCA rotation decorrelates the
    features so the solver converges in far fewer passes. It changes neither the loss nor the
    penalty, so mapping the coefficients back gives the same optimum. If only one class occurs,
    the model predicts it with probability 1.
    """
    n_inputs = len(train.feature_names)
    if not min(train.counts):
        log_odds = -_CERTAIN_LOG_ODDS if train.counts.minority else _CERTAIN_LOG_ODDS
        constant_model = LinearModel(log_odds, [0.0] * n_inputs)
        return constant_model, {"iterations": 0, "stopped_by": "convergence"}
    instances = _instances(train, LOGISTIC_TASK_ROWS, settings.class_weights)
    projected, components = _project_onto_principal_axes(instances, n_inputs)
    model = LogisticRegression(
        featuresCol=VECTOR,
        weightCol="weight",
        regParam=1 / (settings.logistic_inverse_penalty * train.counts.total),
        standardization=False,
        maxIter=settings.logistic_iterations,
        tol=settings.logistic_tolerance,
    ).fit(projected)
    pca_coefs, passthrough_coefs = np.split(
        model.coefficients.toArray(), [components.shape[1]]
    )
    linear = LinearModel(
        model.intercept,
        np.concatenate([components @ pca_coefs, passthrough_coefs]).tolist(),
    )
    iterations = model.summary.totalIterations
    stop_reason = (
        "convergence" if iterations < settings.logistic_iterations else "limit"
    )
    return linear, {"iterations": iterations, "stopped_by": stop_reason}


def fit_boosting(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[SparkModel, dict[str, Any]]:
    """Fit a stochastic gradient boosting classifier with log loss."""
    model = GBTClassifier(
        featuresCol=VECTOR,
        maxIter=settings.boosting_trees,
        maxDepth=settings.boosting_depth,
        maxBins=settings.tree_bins,
        stepSize=settings.boosting_learning_rate,
        subsamplingRate=settings.boosting_row_share,
        seed=settings.seed,
    ).fit(_instances(train, BOOSTING_TASK_ROWS))
    importance = dict(
        zip(train.feature_names, model.featureImportances.toArray().tolist())
    )
    return SparkModel(model), {
        "n_trees": settings.boosting_trees,
        "impurity_importance": importance,
    }


def _n_tree_batches(n_trees: int, n_rows: int) -> int:
    trees_per_batch = max(MIN_GROVE_TREES, MAX_GROVE_PAIRS // max(1, n_rows))
    return min(n_trees, max(GROVES, math.ceil(n_trees / trees_per_batch)))


def fit_forest(
    train: TrainingSet, settings: TrainingSettings
) -> tuple[ForestTable, dict[str, Any]]:
    """Fit a random forest in batches of trees. Every tree bootstraps from the full training set.

    The model is returned as a ``ForestTable``, the format used for serving. It is sent once per
    executor instead of once per task, and scores several times faster than Spark ML's linked nodes.
    """
    spark = train.rows.sparkSession
    instances = _instances(train, FOREST_TASK_ROWS, settings.class_weights)
    n_batches = _n_tree_batches(settings.forest_trees, train.counts.total)
    # Each batch caches its own copy of the rows, so run at most one more than saturates the cores.
    n_to_saturate = math.ceil(
        spark.sparkContext.defaultParallelism / instances.rdd.getNumPartitions()
    )

    def fit_batch(batch_index: int) -> tuple[DataFrame, np.ndarray]:
        n_trees = len(range(batch_index, settings.forest_trees, n_batches))
        model = RandomForestClassifier(
            featuresCol=VECTOR,
            weightCol="weight",
            numTrees=n_trees,
            maxDepth=settings.forest_depth,
            maxBins=settings.tree_bins,
            minInstancesPerNode=settings.forest_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=settings.seed + batch_index * _GROVE_SEED_STRIDE,
        ).fit(instances)
        trees = _model_to_dataframe(spark, model, train.feature_names)
        reindexed_trees = trees.withColumn(
            "tree_id", F.col("tree_id") * n_batches + batch_index
        )
        return reindexed_trees, model.featureImportances.toArray() * n_trees

    batch_fits = [partial(fit_batch, batch_index) for batch_index in range(n_batches)]
    tables, importances = zip(
        *run_concurrently(spark, batch_fits, at_once=min(GROVES, n_to_saturate + 1))
    )
    forest = ForestTable(union_all(tables), train.feature_names)
    normalized_importances = np.sum(importances, axis=0) / (np.sum(importances) or 1)
    importance = dict(zip(train.feature_names, normalized_importances.tolist()))
    return forest, {"n_trees": forest.n_trees, "impurity_importance": importance}


def _model_to_dataframe(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    feature_names: Sequence[str],
) -> DataFrame:
    """Return one row per tree. Saving the model is Spark ML's only public way to read its nodes."""
    is_internal = F.col("leftChild") >= 0
    class_stats = F.col("impurityStats")
    node = F.struct(
        F.when(
            is_internal, F.lit(list(feature_names))[F.col("split.featureIndex")]
        ).alias("feature"),
        F.when(is_internal, F.col("split.leftCategoriesOrThreshold")[0]).alias("cut"),
        F.when(is_internal, F.col("leftChild")).alias("low_child"),
        F.when(is_internal, F.col("rightChild")).alias("high_child"),
        F.when(~is_internal, class_stats[1] / (class_stats[0] + class_stats[1])).alias(
            "probability"
        ),
    )
    # Each group is one tree, so max depth bounds the collected list. Node IDs start at the root.
    nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))["node"]
    with scratch_folder(spark) as folder:
        model.save(f"{folder}/model")
        saved = read_required_parquet(spark, f"{folder}/model/data", "the saved trees")
        by_tree = saved.selectExpr("bigint(treeID) AS tree_id", "nodeData.*").groupBy(
            "tree_id"
        )
        return materialize(by_tree.agg(nodes.alias("nodes")))
