"""SQL fragments shared by the ``*_sql`` modules.

Those modules reproduce job results in plain DuckDB SQL over views named after the tables.
They share no code or constants with the jobs, so tests can use them as an independent reference.
"""

SENSOR_NAMES = (
    "vibration_rms",
    "temperature_motor",
    "current_phase_avg",
    "pressure_level",
    "rpm",
    "hours_since_maintenance",
    "ambient_temp",
    "rul_hours",
)
FEATURE_NAMES = (
    *SENSOR_NAMES,
    "temp_relative",
    "vibration_per_rpm",
    "maintenance_stress",
)

SENSOR_LIST = ", ".join(SENSOR_NAMES)
FEATURE_LIST = ", ".join(FEATURE_NAMES)

DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

RISK_LEVEL = """
    CASE WHEN p < 0.2 THEN 'low' WHEN p < 0.5 THEN 'moderate' WHEN p < 0.75 THEN 'high'
         ELSE 'critical' END AS risk_level"""

RECOMMENDATION = """
    CASE WHEN p < 0.05 THEN 'no_action' WHEN p < 0.75 THEN 'intervene'
         ELSE 'stop' END AS recommendation"""


def nan_to_null(table: str) -> str:
    """Build SQL that replaces non-finite values with null and copies the target to ``label``."""
    double_cols = (*SENSOR_NAMES, "estimated_repair_cost")
    # DuckDB evaluates isnan from Parquet statistics, which exclude NaN; isfinite reads the values.
    replacements = ", ".join(
        f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in double_cols
    )
    return (
        f"(SELECT * REPLACE ({replacements}), failure_within_24h AS label FROM {table})"
    )


def with_engineered_features(relation: str, rpm: str = "rpm") -> str:
    """Build SQL that adds the engineered features; ``rpm`` is the vibration ratio's denominator."""
    return f"""(
        SELECT *, temperature_motor - ambient_temp AS temp_relative,
               vibration_rms / CASE WHEN {rpm} < 1 THEN 1 ELSE {rpm} END AS vibration_per_rpm,
               CASE WHEN hours_since_maintenance > -1 THEN ln(1 + hours_since_maintenance) END
                   AS maintenance_stress
        FROM {relation})"""


def unpivot(relation: str, value_cols: tuple[str, ...], id_cols: str = "label") -> str:
    """Build SQL that unpivots to ``id_cols``, ``sensor``, ``slot`` and ``v``, keeping nulls."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS sensor, {index} AS slot, {name} AS v FROM wide"
        for index, name in enumerate(value_cols)
    )
    return f"(WITH wide AS (SELECT * FROM {relation}) {' UNION ALL '.join(selects)})"


def with_null_row_if_empty(relation: str) -> str:
    """Build SQL that adds an all-null row to an empty relation, so grouping still returns rows."""
    return f"(SELECT found.* FROM (SELECT 1) LEFT JOIN {relation} found ON true)"


def confusion_aggregates(threshold: str) -> str:
    """Build SQL aggregates over ``p`` and ``label`` for the four confusion matrix counts."""
    return f"""
        count(*) FILTER (p >= {threshold} AND label = 1) AS tp,
        count(*) FILTER (p >= {threshold} AND label = 0) AS fp,
        count(*) FILTER (p < {threshold} AND label = 1) AS fn,
        count(*) FILTER (p < {threshold} AND label = 0) AS tn"""


def metrics(scores: str, keys: str) -> str:
    """Build SQL for all evaluation metrics by ``keys``; ROC-AUC uses the rank-sum formula."""
    return f"""(
        SELECT *, coalesce((tp + tn) / nullif(n_scored, 0), 0) AS accuracy, {RATES} FROM (
            SELECT {keys}, count(p) AS n_scored, count(*) FILTER (label = 1) AS n_failing,
                   {confusion_aggregates("0.5")},
                   (sum(mid_rank * label) - n_failing * (n_failing + 1) / 2)
                       / nullif(n_failing * (n_scored - n_failing), 0) AS roc_auc,
                   avg(precision_here) FILTER (label = 1) AS pr_auc
            FROM (
                SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                       avg(label) OVER (PARTITION BY {keys} ORDER BY p DESC) AS precision_here
                FROM {scores} WINDOW rising AS (PARTITION BY {keys} ORDER BY p))
            GROUP BY {keys}))"""


def served_values(relation: str, keys: str) -> str:
    """Build SQL for the imputed, standardised ``served_value`` of each row and model feature."""
    numeric_cases = " ".join(
        f"WHEN feature = '{name}' THEN {name}" for name in FEATURE_NAMES
    )
    return f"""(
        SELECT {keys}, feature, (coalesce(CASE {numeric_cases}
                   WHEN starts_with(feature, 'machine_type_')
                       THEN (feature = 'machine_type_' || machine_type)::DOUBLE
                   ELSE (feature = 'operating_mode_' || operating_mode)::DOUBLE
               END, fill_value) - center) / spread AS served_value
        FROM (SELECT *, unnest((SELECT list(f) FROM served_features f), recursive := true)
              FROM {relation}))"""


def with_served_probability(relation: str, keys: str) -> str:
    """Build SQL that adds the served forest's probability ``p``; requires engineered features."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT * FROM {relation}),
        entries AS MATERIALIZED {served_values("inputs", keys)},
        tree_nodes AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node,
                   unnest(nodes, recursive := true)
            FROM served_trees),
        walk AS (
            SELECT {keys}, unnest((SELECT list(tree_id) FROM served_trees)) AS tree_id, 0 AS node
            FROM inputs
            UNION ALL
            SELECT {keys}, tree_id, if(served_value <= cut, low_child, high_child)
            FROM walk JOIN tree_nodes USING (tree_id, node) JOIN entries USING ({keys}, feature)),
        votes AS (
            SELECT {keys}, list_sum(list(probability ORDER BY tree_id)) / count(*) AS p
            FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY ALL)
        SELECT * FROM inputs JOIN votes USING ({keys}))"""


READINGS = nan_to_null("readings")
HISTORY_FEATURES = with_engineered_features(READINGS)
HOLDOUT_FEATURES = with_engineered_features(nan_to_null("holdout_readings"))
