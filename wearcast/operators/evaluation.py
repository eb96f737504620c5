"""Evaluation metrics for binary classifiers.

``scores`` always has a ``label`` and a non-null failure ``probability``. ``keys`` are the grouping
columns, such as model, or model and fold; they must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.columns import LABEL
from wearcast.functions.common import percent
from wearcast.functions.decisions import DEFAULT_THRESHOLD
from wearcast.functions.metrics import accuracy, precision_recall_f1
from wearcast.operators.ordering import (
    bucket_descending,
    quantile_splits,
    running_totals,
    with_next,
)
from wearcast.runtime import materialize

# Maximum absolute error of the estimated ranking metrics.
ROC_AUC_TOLERANCE = 0.001
PR_AUC_TOLERANCE = 0.0025

# Estimates bin the log-odds, which spreads out scores concentrated near 0 or 1.
BINS_PER_LOGIT = 128
LOGIT_LIMIT = 40

# While a model's error bound exceeds a tolerance, each extra scan splits its highest-error bins.
REFINED_BINS = 256
SLICES_PER_BIN = 512


def _label_counts() -> list[Column]:
    return [
        F.expr(f"count_if({LABEL} = 1) AS failing"),
        F.expr(f"count_if({LABEL} = 0) AS healthy"),
    ]


def _confusion_aggregates(
    threshold: float, failing: str = LABEL, healthy: str = f"1 - {LABEL}"
) -> list[Column]:
    """Build confusion matrix aggregates, weighting rows by ``failing`` and ``healthy`` counts."""
    is_alarm = f"probability >= {float(threshold)!r}D"
    cells = {
        "tp": (is_alarm, failing),
        "fp": (is_alarm, healthy),
        "fn": (f"NOT {is_alarm}", failing),
        "tn": (f"NOT {is_alarm}", healthy),
    }
    return [
        F.expr(f"coalesce(sum(if({condition}, {weight}, 0)), 0) AS {name}")
        for name, (condition, weight) in cells.items()
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts."""
    return counts.withColumns({"accuracy": accuracy(), **precision_recall_f1()})


def confusion_counts(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, predicting failure at or above ``threshold``."""
    return scores.groupBy(*keys).agg(*_confusion_aggregates(threshold))


def metrics_at_thresholds(
    scores: DataFrame, keys: Sequence[str], settings: Mapping[str, float]
) -> DataFrame:
    """Compute confusion counts and rates at each named threshold in a single aggregation."""
    per_setting = [
        F.struct(
            F.lit(name).alias("setting"),
            F.lit(value).alias("threshold"),
            *_confusion_aggregates(value),
        )
        for name, value in settings.items()
    ]
    counts = scores.groupBy(*keys).agg(F.array(*per_setting).alias("settings"))
    return with_rates(counts.select(*keys, F.inline("settings")))


def confusion_cells(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to one row per cell, with its percentage of the actual class."""
    cells = counts.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)",
        "array(tn + fp, fn + tp) AS class_sizes",
    )
    row_pct = percent("n", F.expr("class_sizes[actual]"))
    return cells.withColumn("row_pct", row_pct).drop("class_sizes")


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per-class precision, recall and F1, with their macro and weighted averages."""
    healthy = precision_recall_f1("tn", "fn", "fp")
    failing = precision_recall_f1()
    n_healthy = F.expr("tn + fp")
    n_failing = F.expr("tp + fn")
    n_rows = n_healthy + n_failing
    macro = {name: (healthy[name] + failing[name]) / 2 for name in failing}
    weighted = {
        name: (healthy[name] * n_healthy + failing[name] * n_failing) / n_rows
        for name in failing
    }

    def build_entry(
        name: str, metrics: Mapping[str, Column], support: Column
    ) -> Column:
        metric_columns = (column.alias(metric) for metric, column in metrics.items())
        return F.struct(
            F.lit(name).alias("entry"), *metric_columns, support.alias("support")
        )

    entries = F.array(
        build_entry("healthy", healthy, n_healthy),
        build_entry("failing", failing, n_failing),
        build_entry("macro_avg", macro, n_rows),
        build_entry("weighted_avg", weighted, n_rows),
    )
    return counts.select(*keys, F.inline(entries), accuracy().alias("accuracy"))


def _counts_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count classes per distinct score, in range buckets. Ties are combined before the shuffle."""
    counts = scores.groupBy(*keys, "probability").agg(*_label_counts())
    return bucket_descending(
        counts, "probability", quantile_splits(scores, "probability")
    )


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` with each score as the threshold, plus the class totals."""
    return running_totals(
        counts, keys, [-F.col("probability")], {"tp": "failing", "fp": "healthy"}
    )


def model_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute row counts, confusion counts and rates at ``threshold``, and exact ranking metrics.

    ``roc_auc`` is the fraction of concordant failing-healthy pairs, with ties counting half.
    ``pr_auc`` is average precision, without the interpolation that Spark ML's evaluator applies.
    Either is null if a class that it needs is absent. ``scores`` is scanned twice.
    """
    concordant_pairs = "sum(healthy * (tp - failing / 2))"
    metrics = (
        _with_cumulative_counts(_counts_by_score(scores, keys), keys)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(failing + healthy), 0) AS n_scored"),
            F.expr("coalesce(sum(failing), 0) AS n_failing"),
            *_confusion_aggregates(threshold, "failing", "healthy"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(failing)) * sum(healthy)) AS roc_auc"
            ),
            F.expr(
                "try_divide(sum(failing * (tp / (tp + fp))), sum(failing)) AS pr_auc"
            ),
        )
    )
    return with_rates(metrics)


def _with_origin(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the curve's origin: a point with no positive predictions and a null threshold."""
    is_top_score = "tp = failing AND fp = healthy"
    return points.selectExpr(
        "*",
        f"explode(if({is_top_score}, array(true, false), array(false))) AS is_origin",
    ).selectExpr(
        *keys,
        "if(is_origin, NULL, probability) AS threshold",
        "if(is_origin, 0, tp) AS tp",
        "if(is_origin, 0, fp) AS fp",
        "tp_total",
        "fp_total",
    )


def roc_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact ROC curve, dropping intermediate points between identical steps."""
    step = F.struct("failing", "healthy")
    counts = _counts_by_score(scores, keys)
    points = with_next(
        _with_cumulative_counts(counts, keys), counts, keys, -F.col("probability"), step
    )
    is_corner = F.expr("tp = failing AND fp = healthy") | ~F.col("next").eqNullSafe(
        step
    )
    return _with_origin(points.where(is_corner), keys).selectExpr(
        *keys,
        *("threshold", "tp", "fp"),
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
    )


def precision_recall_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact precision-recall curve, with prevalence as the no-skill baseline."""
    points = _with_cumulative_counts(_counts_by_score(scores, keys), keys)
    return _with_origin(points, keys).selectExpr(
        *keys,
        *("threshold", "tp", "fp"),
        "coalesce(try_divide(tp, tp + fp), 1) AS precision",
        "if(threshold IS NULL, 0, coalesce(try_divide(tp, tp_total), 1)) AS recall",
        "tp_total / (tp_total + fp_total) AS prevalence",
    )


def _count_bins(scores: DataFrame, *bin_keys: Column | str) -> DataFrame:
    score_bounds = (
        F.min("probability").alias("lowest"),
        F.max("probability").alias("highest"),
    )
    return scores.groupBy(*bin_keys).agg(*_label_counts(), *score_bounds)


def _with_error_bounds(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add bounds on each bin's summed precision, and its errors as fractions of the tolerances."""
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(F.desc("lowest"))
    sums = {"tp": ("failing", cumulative_window), "fp": ("healthy", cumulative_window)}
    sums |= {
        "all_failing": ("failing", group_window),
        "all_healthy": ("healthy", group_window),
    }
    first_tp = "(tp - failing + 1)"
    if_scores_differ = "failing * if(lowest < highest"
    roc_error = f"try_divide({if_scores_differ}, healthy / 2, 0), double(all_failing) * all_healthy)"
    pr_error = "try_divide((best - worst) / 2, all_failing)"
    upper_bound = (
        f"{if_scores_differ}, tp / greatest(tp + fp - healthy, 1), tp / (tp + fp))"
    )
    lower_bound = f"{if_scores_differ}, {first_tp} / ({first_tp} + fp), tp / (tp + fp))"
    return (
        bins.withColumns(
            {
                name: F.sum(column).over(window)
                for name, (column, window) in sums.items()
            }
        )
        .withColumns({"best": F.expr(upper_bound), "worst": F.expr(lower_bound)})
        .withColumn(
            "roc_doubt", F.expr(f"coalesce({roc_error}, 0) / {ROC_AUC_TOLERANCE}D")
        )
        .withColumn(
            "pr_doubt", F.expr(f"coalesce({pr_error}, 0) / {PR_AUC_TOLERANCE}D")
        )
    )


def _select_bins_to_refine(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select up to ``REFINED_BINS`` highest-error bins from each group that exceeds a tolerance."""
    window = Window.partitionBy(*keys)
    error = F.greatest("roc_doubt", "pr_doubt")
    exceeds_tolerance = (
        F.greatest(F.sum("roc_doubt").over(window), F.sum("pr_doubt").over(window)) > 1
    )
    rank = F.row_number().over(window.orderBy(error.desc(), "lowest"))
    flagged = bins.withColumn(
        "is_refined", exceeds_tolerance & (error > 0) & (rank <= REFINED_BINS)
    )
    return flagged.where("is_refined").select(*keys, "bin", "lowest", "highest")


def estimated_ranking_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC and average precision, shuffling only bin counts and usually scanning once.

    Only the order within a bin is unknown, which gives upper and lower bounds for both metrics.
    The estimate is their midpoint. The highest-error bins are subdivided and recounted until the
    error is within the tolerances.
    """
    logit = (
        f"CASE WHEN probability <= 0 THEN -{LOGIT_LIMIT + 1} WHEN probability >= 1 "
        f"THEN {LOGIT_LIMIT} ELSE greatest(ln(probability / (1 - probability)), -{LOGIT_LIMIT}) END"
    )
    slice_index = F.expr(
        f"floor((probability - lowest) / (highest - lowest) * {SLICES_PER_BIN})"
    )
    binned = scores.withColumn("bin", F.expr(f"floor({logit} * {BINS_PER_LOGIT})"))
    counts = _count_bins(binned, *keys, "bin")
    while True:
        bins = materialize(_with_error_bounds(counts, keys))
        bins_to_refine = _select_bins_to_refine(bins, keys)
        if bins_to_refine.isEmpty():
            break
        scores_to_rebin = binned.join(bins_to_refine, [*keys, "bin"]).where(
            "probability BETWEEN lowest AND highest"
        )
        slices = _count_bins(
            scores_to_rebin, *keys, "bin", F.col("lowest").alias("sliced"), slice_index
        )
        unchanged_bins = bins.join(bins_to_refine, [*keys, "lowest"], "left_anti")
        counts = unchanged_bins.select(counts.columns).union(
            slices.select(counts.columns)
        )
    n_pairs = "double(sum(failing)) * sum(healthy)"
    return bins.groupBy(*keys).agg(
        F.expr("sum(failing + healthy) AS n_scored"),
        F.expr("sum(failing) AS n_failing"),
        F.expr(f"try_divide(sum(healthy * (tp - failing / 2)), {n_pairs}) AS roc_auc"),
        F.expr("try_divide(sum(best + worst) / 2, sum(failing)) AS pr_auc"),
    )
