"""DuckDB SQL reference queries for the jobs in ``plans.monitoring``."""

from wearcast.plans.scoring_sql import VALID_REQUESTS
from wearcast.plans.shared_sql import (
    FEATURE_NAMES,
    HISTORY_FEATURES,
    HOLDOUT_FEATURES,
    RATES,
    READINGS,
    RECOMMENDATION,
    RISK_LEVEL,
    confusion_aggregates,
    metrics,
    with_null_row_if_empty,
    unpivot,
    with_engineered_features,
    with_served_probability,
)

_SCORED_HOLDOUT = with_served_probability(HOLDOUT_FEATURES, "reading_id")
_LATEST = f"""(
    SELECT * FROM {READINGS}
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, reading_id DESC) = 1)"""
_VIBRATION_LIMIT = f"""(
    SELECT q[2] + 1.5 * (q[2] - q[1])
    FROM (SELECT quantile_cont(vibration_per_rpm, [0.25, 0.75]) AS q FROM {HISTORY_FEATURES}))"""

MAINTENANCE_ALERTS = " UNION ALL ".join(
    f"""SELECT * FROM (
            SELECT reading_id, '{rule}' AS rule_name, machine_id, ts, {column} AS observed,
                   {limit}::DOUBLE AS limit_value, '{action}' AS action
            FROM {HISTORY_FEATURES})
        WHERE observed {operator} limit_value"""
    for rule, column, operator, limit, action in (
        ("low_life", "rul_hours", "<", "20", "intervene_now"),
        (
            "high_vibration",
            "vibration_per_rpm",
            ">",
            _VIBRATION_LIMIT,
            "inspect_mechanics",
        ),
        ("overheating", "temperature_motor", ">", "70", "check_cooling"),
        ("overdue", "hours_since_maintenance", ">", "400", "schedule_maintenance"),
    )
)

SCORE_READING_HISTORY = f"""
    SELECT reading_id, machine_id, ts, p AS probability, (p >= 0.05)::INT AS prediction,
           {RISK_LEVEL}
    FROM {with_served_probability(HISTORY_FEATURES, "reading_id")}"""

FLEET_RISK_RANKING = f"""
    SELECT machine_id, reading_id, ts, round(p, 4) AS probability_failure, p >= 0.05 AS at_risk,
           {RISK_LEVEL}, row_number() OVER (ORDER BY round(p, 4) DESC, machine_id) AS priority
    FROM {with_served_probability(with_engineered_features(_LATEST), "reading_id")}"""

_SCENARIOS = " UNION ALL ".join(
    f"""SELECT * REPLACE ({vibration}::DOUBLE AS vibration_rms, {temp}::DOUBLE AS temperature_motor,
                          {hours}::DOUBLE AS hours_since_maintenance, {rul}::DOUBLE AS rul_hours),
               '{name}' AS scenario
        FROM {_LATEST}"""
    for name, vibration, temp, hours, rul in (
        ("healthy", 0.8, 42, 50, 120),
        ("watch", 3, 65, 300, 30),
        ("critical", 8.5, 85, 600, 5),
    )
)
_SCENARIO_READINGS = (
    f"(SELECT *, 'as_measured' AS scenario FROM {_LATEST} UNION ALL {_SCENARIOS})"
)

WHAT_IF_SCENARIOS = f"""
    SELECT machine_id, scenario, round(p, 4) AS probability_failure, (p >= 0.05)::INT AS prediction,
           {RISK_LEVEL}, {RECOMMENDATION}
    FROM {with_served_probability(with_engineered_features(_SCENARIO_READINGS), "machine_id, scenario")}"""

MONTHLY_MODEL_QUALITY = f"""
    SELECT * EXCLUDE (f1), tp + fn > 0 AND recall < 0.9 AS below_target
    FROM (SELECT strftime(ts, '%Y-%m') AS month, {confusion_aggregates("0.05")}, {RATES}
          FROM {_SCORED_HOLDOUT} GROUP BY month)"""

MODEL_CARD = f"""
    WITH scores AS MATERIALIZED (
        SELECT 'served' AS model, label, p FROM {with_null_row_if_empty(_SCORED_HOLDOUT)})
    SELECT (SELECT count(*) FROM served_trees) AS n_trees,
           (SELECT count(*) FROM served_features) AS n_features,
           (SELECT list(feature ORDER BY importance DESC, feature)[:5] FROM served_features)
               AS top_features,
           n_scored AS n_test, n_failing, accuracy, even.precision, even.recall, even.f1,
           roc_auc, pr_auc, 0.05::DOUBLE AS threshold,
           service.precision AS service_precision, service.recall AS service_recall
    FROM {metrics("scores", "model")} even
    JOIN (SELECT model, {confusion_aggregates("0.05")}, {RATES} FROM scores GROUP BY model) service
    USING (model)"""

_SCORED_FAILING = with_served_probability(
    f"(SELECT * FROM {HISTORY_FEATURES} WHERE label = 1)", "reading_id"
)

FAILURE_EPISODE_DETECTION = f"""
    WITH marked AS (
        SELECT reading_id, machine_id, ts,
               coalesce(lag(label) OVER timeline = 0
                        OR ts > lag(ts) OVER timeline + INTERVAL 24 HOUR, true) AS opens
        FROM {READINGS} WINDOW timeline AS (PARTITION BY machine_id ORDER BY ts, reading_id)),
    numbered AS (
        SELECT reading_id,
               sum(opens::INT) OVER (PARTITION BY machine_id ORDER BY ts, reading_id) AS episode
        FROM marked)
    SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, machine_id,
           min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
           count(*) FILTER (p >= 0.05) AS n_alarms, n_alarms = 0 AS is_missed,
           min(ts) FILTER (p >= 0.05) AS first_alarm_ts,
           (epoch_us(end_ts) - epoch_us(first_alarm_ts)) / 3.6e9 AS warning_hours,
           max(estimated_repair_cost) AS repair_cost
    FROM {_SCORED_FAILING} JOIN numbered USING (reading_id) GROUP BY machine_id, episode"""

_TRAIN_AND_LIVE = f"""(
    SELECT 'train' AS month, * FROM {HISTORY_FEATURES} UNION ALL BY NAME
    SELECT strftime(sent_at, '%Y-%m') AS month, * FROM {with_engineered_features(VALID_REQUESTS)})"""

INPUT_DRIFT_REPORT = f"""
    WITH sides AS MATERIALIZED {_TRAIN_AND_LIVE},
    cells AS (
        SELECT month, sensor AS feature, v, NULL AS level
        FROM {unpivot("sides", FEATURE_NAMES, "month")}
        UNION ALL SELECT month, 'machine_type', NULL, machine_type FROM sides
        UNION ALL SELECT month, 'operating_mode', NULL, operating_mode FROM sides),
    counted AS (
        SELECT months.month, feature, v, level, v IS NULL AND level IS NULL AS is_gap,
               count(*) FILTER (cells.month = 'train') AS train,
               count(*) FILTER (cells.month != 'train') AS live
        FROM (SELECT DISTINCT month FROM sides WHERE month != 'train') months
        JOIN cells ON cells.month IN ('train', months.month) GROUP BY ALL),
    compared AS (
        SELECT *, nullif(sum(train) OVER present, 0) AS all_train,
               nullif(sum(live) OVER present, 0) AS all_live,
               sum(train) OVER rising AS train_so_far, sum(live) OVER rising AS live_so_far
        FROM counted WINDOW present AS (PARTITION BY month, feature, is_gap),
                            rising AS (PARTITION BY month, feature, is_gap ORDER BY v))
    SELECT month, feature, sum(train)::BIGINT AS n_train, sum(live)::BIGINT AS n_live,
           100 * sum(train * is_gap::INT) / nullif(n_train, 0) AS train_missing_pct,
           100 * sum(live * is_gap::INT) / n_live AS live_missing_pct,
           coalesce(
               max(abs(train_so_far / all_train - live_so_far / all_live)) FILTER (v IS NOT NULL),
               sum(abs(train / all_train - live / all_live) / 2) FILTER (level IS NOT NULL)
           ) AS distance
    FROM compared GROUP BY month, feature"""
