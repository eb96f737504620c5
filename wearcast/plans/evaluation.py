"""Jobs that evaluate and compare models using their logged scores.

Training runs log their scores in the same tables, so the output directory of
``cross_validate_models`` or ``train_and_select_model`` can be passed as ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions.decisions import (
    DEFAULT_THRESHOLD,
    RECALL_TARGET,
    SERVICE_THRESHOLD,
)
from wearcast.operators import comparison, evaluation, thresholds
from wearcast.runtime import materialize, resolve_output_dir
from wearcast.sources.outputs import write_table
from wearcast.sources.tables import read_score_log

PER_MODEL = ("model_name",)
PER_FOLD = ("model_name", "fold")

THRESHOLD_SETTINGS = {"default": DEFAULT_THRESHOLD, "production": SERVICE_THRESHOLD}


def _test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_metrics(read_score_log(spark, data_dir), PER_MODEL)


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_metrics(
        read_score_log(spark, data_dir, "cv_scores"), PER_FOLD
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and rates at the default and production thresholds."""
    scores = read_score_log(spark, data_dir)
    return evaluation.metrics_at_thresholds(scores, PER_MODEL, THRESHOLD_SETTINGS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision, both threshold-independent."""
    metrics = _test_metrics(spark, data_dir)
    return metrics.select("model_name", "n_scored", "n_failing", "roc_auc", "pr_auc")


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.001 and average precision within 0.0025, without sorting scores."""
    return evaluation.estimated_ranking_metrics(
        read_score_log(spark, data_dir), PER_MODEL
    )


def confusion_cells(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each model's confusion matrix, with every cell as a percentage of its actual class."""
    counts = evaluation.confusion_counts(
        read_score_log(spark, data_dir), PER_MODEL, threshold
    )
    return evaluation.confusion_cells(counts, PER_MODEL)


def per_class_report(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with macro and weighted averages."""
    counts = evaluation.confusion_counts(
        read_score_log(spark, data_dir), PER_MODEL, threshold
    )
    return evaluation.classification_report(counts, PER_MODEL)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed to plot each model's exact ROC curve."""
    return evaluation.roc_points(read_score_log(spark, data_dir), PER_MODEL)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall per distinct score, with the no-skill baseline."""
    return evaluation.precision_recall_points(
        read_score_log(spark, data_dir), PER_MODEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall trade-off for thresholds from 0.05 to 0.94."""
    return thresholds.threshold_sweep(read_score_log(spark, data_dir), PER_MODEL)


def decision_thresholds(
    spark: SparkSession, data_dir: str, *, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Find each model's best-F1 threshold, and the lowest and highest meeting the recall target."""
    return thresholds.choose_thresholds(
        threshold_sweep(spark, data_dir), PER_MODEL, recall_target
    )


def metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model for each of the six test metrics."""
    return comparison.metric_leaders(_test_metrics(spark, data_dir))


def cv_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each model's metrics across cross-validation folds."""
    return comparison.fold_summary(_fold_metrics(spark, data_dir))


def cv_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for F1, recall and ROC-AUC to show stability across folds."""
    return comparison.fold_box_stats(_fold_metrics(spark, data_dir))


def model_comparison_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare test and cross-validation metrics across models and flag the best model.

    The returned metrics are unrounded; the table written for the dashboard stores them as strings.
    """
    output_path = resolve_output_dir(spark, output_dir, "model_comparison_table")
    fold_scores = read_score_log(spark, data_dir, "cv_scores")
    fold_rates = evaluation.with_rates(
        evaluation.confusion_counts(fold_scores, PER_FOLD)
    )
    metrics = comparison.compare_models(_test_metrics(spark, data_dir), fold_rates)
    table = materialize(
        metrics.select(
            "model_name", *comparison.TEST_METRICS, *comparison.CV_FIGURES, "is_best"
        )
    )
    write_table(comparison.for_display(table), f"{output_path}/comparison")
    return table
