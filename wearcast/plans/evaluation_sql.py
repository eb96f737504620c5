"""DuckDB SQL equivalents of the jobs in ``plans.evaluation``."""

from wearcast.plans.shared_sql import RATES, confusion_aggregates, metrics, unpivot


def _non_null_scores(table: str) -> str:
    return f"""(SELECT *, probability AS p, failure_within_24h AS label FROM {table}
                WHERE probability IS NOT NULL)"""


_SCORES = _non_null_scores("model_scores")
_TEST_METRICS = metrics(_SCORES, "model_name")
_FOLD_METRICS = metrics(_non_null_scores("cv_scores"), "model_name, fold")


def _metric_values(table: str, *metric_names: str) -> str:
    return f"""(SELECT model_name, sensor AS metric, v FROM {unpivot(table, metric_names, "model_name")}
                WHERE v IS NOT NULL)"""


_CURVE = f"""
    levels AS (
        SELECT model_name, p AS threshold, count(*) FILTER (label = 1) AS failing,
               count(*) FILTER (label = 0) AS healthy,
               sum(failing) OVER falling::BIGINT AS tp, sum(healthy) OVER falling::BIGINT AS fp,
               coalesce(row_number() OVER falling > 1 AND lead(failing) OVER falling = failing
                        AND lead(healthy) OVER falling = healthy, false) AS is_redundant
        FROM {_SCORES} GROUP BY model_name, p
        WINDOW falling AS (PARTITION BY model_name ORDER BY p DESC)),
    points AS (
        SELECT *, max(tp) OVER model AS n_failing, max(fp) OVER model AS n_healthy
        FROM (SELECT model_name, threshold, tp, fp, is_redundant FROM levels
              UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, false FROM levels)
        WINDOW model AS (PARTITION BY model_name))"""

THRESHOLD_METRICS = f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {RATES}
    FROM (
        SELECT model_name, setting, threshold, {confusion_aggregates("threshold")}
        FROM (SELECT *, unnest(['default', 'production']) AS setting,
                     unnest([0.5, 0.05])::DOUBLE AS threshold FROM {_SCORES})
        GROUP BY ALL)"""

RANKING_METRICS = (
    f"SELECT model_name, n_scored, n_failing, roc_auc, pr_auc FROM {_TEST_METRICS}"
)

CONFUSION_CELLS = f"""
    SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY model_name, actual), 0) AS row_pct
    FROM (SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
                 unnest([tn, fp, fn, tp]) AS n FROM {_TEST_METRICS})"""

PER_CLASS_REPORT = f"""
    WITH measured AS {_TEST_METRICS},
    classes AS (
        SELECT model_name, entry, {RATES}, tp + fn AS support, accuracy
        FROM (SELECT model_name, 'failing' AS entry, tp, fp, fn, accuracy FROM measured
              UNION ALL SELECT model_name, 'healthy', tn, fn, fp, accuracy FROM measured))
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, average, weighted_avg(precision, weight), weighted_avg(recall, weight),
           weighted_avg(f1, weight), sum(support)::BIGINT, max(accuracy)
    FROM (SELECT *, unnest(['macro_avg', 'weighted_avg']) AS average, unnest([1, support]) AS weight
          FROM classes)
    GROUP BY model_name, average"""

ROC_POINTS = f"""
    WITH {_CURVE}
    SELECT model_name, threshold, tp, fp, tp / nullif(n_failing, 0) AS tpr,
           fp / nullif(n_healthy, 0) AS fpr
    FROM points WHERE NOT is_redundant"""

PRECISION_RECALL_POINTS = f"""
    WITH {_CURVE}
    SELECT model_name, threshold, tp, fp, if(threshold IS NULL, 1, tp / (tp + fp)) AS precision,
           CASE WHEN threshold IS NULL THEN 0 WHEN n_failing = 0 THEN 1 ELSE tp / n_failing END
               AS recall,
           n_failing / (n_failing + n_healthy) AS prevalence
    FROM points"""

THRESHOLD_SWEEP = f"""
    SELECT * EXCLUDE (tn), {RATES}
    FROM (
        SELECT model_name, step, threshold, {confusion_aggregates("threshold")}
        FROM (SELECT *, 0.05e0 + step * 0.010000000000000002e0 AS threshold
              FROM (SELECT *, unnest(range(90))::INT AS step FROM {_SCORES}))
        GROUP BY ALL)"""

DECISION_THRESHOLDS = f"""
    WITH sweep AS ({THRESHOLD_SWEEP}),
    picks AS (
        SELECT model_name, best, unnest(['best_f1', 'recall_lowest', 'recall_highest']) AS policy,
               unnest([best, lowest, highest]) AS pick
        FROM (SELECT model_name, first(step ORDER BY f1 DESC, step) AS best,
                     min(step) FILTER (recall >= 0.9) AS lowest,
                     max(step) FILTER (recall >= 0.9) AS highest
              FROM sweep GROUP BY model_name))
    SELECT model_name, policy, step, threshold, precision, recall, f1, pick IS NULL AS fell_back
    FROM picks JOIN sweep USING (model_name) WHERE step = coalesce(pick, best)"""

_FOLD_METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc")

METRIC_LEADERS = f"""
    SELECT metric, first(model_name ORDER BY v DESC, model_name) AS model_name, max(v) AS best_value
    FROM {_metric_values(_TEST_METRICS, *_FOLD_METRIC_NAMES, "pr_auc")} GROUP BY metric"""

CV_METRIC_SUMMARY = f"""
    SELECT model_name, metric, count(*) AS n_folds, avg(v) AS mean, stddev_pop(v) AS std
    FROM {_metric_values(_FOLD_METRICS, *_FOLD_METRIC_NAMES)} GROUP BY ALL"""

CV_BOX_STATS = f"""
    SELECT model_name, metric, avg(v) AS mean, q1, median(v) AS median, q3,
           least(q1, min(v) FILTER (NOT is_flier)) AS whisker_low,
           greatest(q3, max(v) FILTER (NOT is_flier)) AS whisker_high,
           count(*) FILTER (is_flier) AS n_fliers
    FROM (
        SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.75) OVER box AS q3,
               v < q1 - 1.5 * (q3 - q1) - 1e-12 OR v > q3 + 1.5 * (q3 - q1) + 1e-12 AS is_flier
        FROM {_metric_values(_FOLD_METRICS, "f1", "recall", "roc_auc")}
        WINDOW box AS (PARTITION BY model_name, metric))
    GROUP BY model_name, metric, q1, q3"""

MODEL_COMPARISON_TABLE = f"""
    SELECT model_name, accuracy, precision, recall, f1, roc_auc, pr_auc,
           cv_f1_mean, cv_f1_std, cv_recall_mean,
           row_number() OVER (ORDER BY f1 DESC, model_name) = 1 AS is_best
    FROM {_TEST_METRICS}
    LEFT JOIN (SELECT model_name, avg(f1) AS cv_f1_mean, stddev_pop(f1) AS cv_f1_std,
                      avg(recall) AS cv_recall_mean
               FROM {_FOLD_METRICS} GROUP BY model_name) USING (model_name)"""
