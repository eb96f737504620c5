"""DuckDB SQL equivalents of the jobs in ``plans.exploration``."""

from wearcast.plans.shared_sql import (
    FEATURE_NAMES,
    HISTORY_FEATURES,
    READINGS,
    SENSOR_NAMES,
    with_null_row_if_empty,
    unpivot,
)

_CELLS = unpivot(with_null_row_if_empty(READINGS), SENSOR_NAMES)
_VALUES = f"(SELECT * FROM {_CELLS} WHERE v IS NOT NULL)"
_RATE = """count(*) AS n_readings, count(*) FILTER (label = 1) AS n_failing,
    100 * n_failing / nullif(n_readings, 0) AS failure_pct"""
_STRENGTH = """
    CASE WHEN abs(r) > 0.3 THEN 'strong' WHEN abs(r) > 0.15 THEN 'moderate' ELSE 'weak' END"""


def _union(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def _pearson(x: str, y: str) -> str:
    return f"CASE WHEN NOT isnan(corr({x}, {y})) THEN corr({x}, {y}) END"


def _fences(keys: str) -> str:
    return f"""(
        SELECT {keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM {_VALUES} GROUP BY {keys})"""


def _histogram(values: str, keys: str, bins: str) -> str:
    return f"""(
        WITH series AS (SELECT * FROM {values}),
        ranges AS (
            SELECT {keys}, {bins} AS k, count(*) AS size, if(min(v) = max(v), 0.5, 0) AS margin,
                   min(v) - margin AS lo, (max(v) + margin - lo) / k AS w
            FROM series GROUP BY {keys}),
        counts AS (
            SELECT {keys}, least(floor((v - lo) / w), k - 1)::INT AS bin, count(*) AS found
            FROM series JOIN ranges USING ({keys}) GROUP BY ALL)
        SELECT {keys}, bin, lo + bin * w AS bin_start, w AS bin_width, coalesce(found, 0) AS n,
               n / (size * w) AS density
        FROM (SELECT *, unnest(range(k))::INT AS bin FROM ranges)
        LEFT JOIN counts USING ({keys}, bin))"""


_FLAGGED = f"""(
    SELECT *, v < low_fence OR v > high_fence AS is_outlier
    FROM {_CELLS} JOIN {_fences("sensor")} USING (sensor))"""

DATASET_PROFILE = """
    SELECT count(*) AS n_readings,
           (SELECT count(*) - 1 FROM (DESCRIBE readings))::INT AS n_columns,
           min(ts)::DATE AS first_day, max(ts)::DATE AS last_day,
           count(DISTINCT machine_id) AS n_machines, count(DISTINCT machine_type) AS n_types,
           coalesce(list_sort(list_distinct(list(machine_type))), []) AS machine_types
    FROM readings"""

_GAPS = _union(
    f"""SELECT '{column}' AS column_name, '{dtype}' AS data_type,
               count(*) - count({column}) AS n_missing, 100 * n_missing / count(*) AS missing_pct
        FROM {READINGS}"""
    for dtype, columns in {
        "string": ("machine_type", "operating_mode", "failure_type"),
        "double": (*SENSOR_NAMES, "estimated_repair_cost"),
    }.items()
    for column in columns
)
MISSING_VALUE_AUDIT = f"""
    SELECT *, missing_pct > 5 AS above_limit,
           row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank
    FROM ({_GAPS}) WHERE n_missing > 0"""

DESCRIBE_SENSORS = f"""
    SELECT sensor, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
           if(mean = 0, 0, 100 * abs(std / mean)) AS cv_pct,
           CASE WHEN cv_pct > 30 THEN 'high' WHEN cv_pct > 10 THEN 'moderate' ELSE 'low' END
               AS dispersion
    FROM {_CELLS} GROUP BY sensor"""

CATEGORY_VALUE_COUNTS = f"""
    SELECT sensor AS column_name, v AS category, count(*) AS n,
           100 * n / sum(n) OVER (PARTITION BY sensor) AS share_pct,
           row_number() OVER (PARTITION BY sensor ORDER BY n DESC, v)::INT AS count_rank
    FROM {unpivot(READINGS, ("machine_type", "operating_mode", "failure_type"))}
    WHERE v IS NOT NULL GROUP BY sensor, v"""

CLASS_BALANCE = f"""
    SELECT count(*) FILTER (label = 0) AS n_healthy, count(*) FILTER (label = 1) AS n_failing,
           100 * avg(label) AS failing_pct, 100 * avg(1 - label) AS naive_accuracy_pct,
           n_healthy / nullif(n_failing, 0) AS imbalance_ratio,
           floor(imbalance_ratio)::BIGINT AS whole_ratio
    FROM {READINGS}"""

EARLIEST_READINGS = (
    f"SELECT * EXCLUDE (label) FROM {READINGS} ORDER BY ts, reading_id LIMIT 5"
)

LEAKAGE_CROSSTAB = f"""
    SELECT failure_type, count(*) FILTER (label = 0) AS n_healthy,
           count(*) FILTER (label = 1) AS n_failing, min(label) = max(label) AS one_sided
    FROM {READINGS} WHERE failure_type IS NOT NULL GROUP BY failure_type"""

LEAKAGE_RULE_CHECKS = _union(
    f"""SELECT '{rule_name}' AS rule_name, count(*) AS n_checked,
               count(*) FILTER ({violation_filter}) AS n_violations, n_violations = 0 AS holds
        FROM {READINGS} WHERE {scope_filter}"""
    for rule_name, scope_filter, violation_filter in (
        ("none_means_healthy", "failure_type = 'none'", "label = 1"),
        ("fault_means_failing", "failure_type <> 'none'", "label = 0"),
        (
            "healthy_costs_nothing",
            "label = 0",
            "estimated_repair_cost IS DISTINCT FROM 0",
        ),
    )
)

LEAKAGE_PURITY_SCAN = _union(
    f"""SELECT '{column}' AS column_name, count(*) AS n_rows, count(DISTINCT {column}) AS n_values,
               count(*) FILTER (is_pure) AS n_pure_rows, n_pure_rows / nullif(n_rows, 0) AS purity,
               coalesce(bool_and(is_pure), false) AS leaks
        FROM (SELECT *, min(label) OVER same = max(label) OVER same AS is_pure FROM {READINGS}
              WHERE {column} IS NOT NULL WINDOW same AS (PARTITION BY {column}))"""
    for column in (
        "machine_id",
        "machine_type",
        "operating_mode",
        "failure_type",
        "estimated_repair_cost",
    )
)

FAILURE_RATE_BY_TYPE = f"""
    SELECT machine_type, {_RATE},
           row_number() OVER (ORDER BY failure_pct, machine_type)::INT AS rate_rank
    FROM {READINGS} WHERE machine_type IS NOT NULL GROUP BY machine_type"""

FAILURE_RATE_BY_MODE = f"""
    SELECT operating_mode, {_RATE},
           100 * failure_pct / nullif(sum(failure_pct) OVER (), 0) AS risk_share_pct
    FROM {READINGS} WHERE operating_mode IS NOT NULL GROUP BY operating_mode"""

FAILURE_RATE_BY_MACHINE = (
    f"SELECT machine_id, {_RATE} FROM {READINGS} GROUP BY machine_id"
)

FAILURE_RATE_EXTREMES = _union(
    f"""SELECT '{dimension}' AS dimension,
               first(name ORDER BY failure_pct DESC, {keys}) AS riskiest,
               max(failure_pct) AS riskiest_pct,
               first(name ORDER BY failure_pct, {keys}) AS safest, min(failure_pct) AS safest_pct,
               riskiest_pct - safest_pct AS spread_points, spread_points < {spread_threshold} AS homogeneous
        FROM (SELECT {keys}, {name_expr} AS name, {_RATE} FROM {READINGS} GROUP BY {keys})
        WHERE name IS NOT NULL HAVING count(*) > 0"""
    for dimension, keys, name_expr, spread_threshold in (
        ("machine_type", "machine_type", "machine_type", "3"),
        ("operating_mode", "operating_mode", "operating_mode", "NULL"),
        ("machine_id", "machine_id", "machine_id::VARCHAR", "5"),
        (
            "type_and_mode",
            "machine_type, operating_mode",
            "machine_type || '/' || operating_mode",
            "NULL",
        ),
    )
)

FAILURE_RATE_PIVOT = f"""
    SELECT machine_type, 100 * avg(label) FILTER (operating_mode = 'idle') AS idle_pct,
           100 * avg(label) FILTER (operating_mode = 'normal') AS normal_pct,
           100 * avg(label) FILTER (operating_mode = 'peak') AS peak_pct
    FROM {READINGS}
    WHERE machine_type IS NOT NULL AND operating_mode IN ('idle', 'normal', 'peak')
    GROUP BY machine_type"""

MONTHLY_FAILURE_RATE = f"""
    SELECT strftime(ts, '%Y-%m') AS month, {_RATE}, avg(failure_pct) OVER () AS mean_monthly_pct
    FROM {READINGS} GROUP BY month"""

FAILURE_RATE_DRIFT = _union(
    f"""SELECT '{grain}' AS grain, count(*) AS n_periods, avg(failure_pct) AS mean_pct,
               list_avg(list(failure_pct ORDER BY period)[:3]) AS first_pct,
               list_avg(list(failure_pct ORDER BY period DESC)[:3]) AS last_pct,
               last_pct - first_pct AS drift_points,
               100 * stddev_samp(failure_pct) / nullif(mean_pct, 0) AS cv_pct,
               abs(drift_points) < 2 AS is_stable
        FROM (SELECT date_trunc('{grain}', ts) AS period, {_RATE} FROM {READINGS} GROUP BY 1)"""
    for grain in ("month", "day")
)

_NUMBERED = unpivot(
    with_null_row_if_empty(READINGS),
    (*SENSOR_NAMES, "failure_within_24h"),
    "reading_id",
)
CORRELATION_MATRIX = f"""
    SELECT a.sensor AS column_a, b.sensor AS column_b, count(a.v + b.v) AS n_pairs,
           {_pearson("a.v", "b.v")} AS r,
           coalesce(abs(r) > 0.5 AND b.sensor <> 'failure_within_24h', false) AS collinear
    FROM {_NUMBERED} a JOIN {_NUMBERED} b
         ON a.reading_id IS NOT DISTINCT FROM b.reading_id AND a.slot < b.slot
    GROUP BY a.sensor, b.sensor"""

TARGET_CORRELATION = f"""
    SELECT sensor AS feature, count(v) AS n, {_pearson("v", "label")} AS r, {_STRENGTH} AS strength,
           CASE WHEN r > 0 THEN 'positive' WHEN r IS NOT NULL THEN 'negative' END AS direction,
           row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, sensor)::INT AS signal_rank
    FROM {unpivot(with_null_row_if_empty(HISTORY_FEATURES), FEATURE_NAMES)} GROUP BY sensor"""

ENGINEERED_FEATURE_GAIN = f"""
    WITH measured AS ({TARGET_CORRELATION})
    SELECT derived AS feature, source_sensor, f.r AS feature_r, s.r AS source_r,
           100 * (abs(f.r) - abs(s.r)) / nullif(abs(s.r), 0) AS gain_pct
    FROM (VALUES ('temp_relative', 'temperature_motor'), ('vibration_per_rpm', 'vibration_rms'),
                 ('maintenance_stress', 'hours_since_maintenance')) pairs(derived, source_sensor)
    JOIN measured f ON f.feature = derived JOIN measured s ON s.feature = source_sensor"""

SENSOR_SEPARABILITY = f"""
    SELECT *, CASE WHEN cohen_d > 0.8 THEN 'strong' WHEN cohen_d > 0.5 THEN 'medium'
                   ELSE 'weak' END AS strength,
           if(mean_failing > mean_healthy, 'higher', 'lower') AS direction,
           row_number() OVER (ORDER BY cohen_d DESC, sensor)::INT AS separation_rank
    FROM (
        SELECT sensor, avg(v) FILTER (label = 0) AS mean_healthy,
               avg(v) FILTER (label = 1) AS mean_failing,
               abs(mean_failing - mean_healthy) / nullif(sqrt(
                   (var_samp(v) FILTER (label = 0) + var_samp(v) FILTER (label = 1)) / 2), 0)
                   AS cohen_d
        FROM {_VALUES} GROUP BY sensor)
    WHERE cohen_d IS NOT NULL"""

CLASS_DENSITY_HISTOGRAMS = f"SELECT * FROM {_histogram(_VALUES, 'sensor, label', '50')}"

KEY_SENSOR_HISTOGRAMS = f"""
    SELECT * EXCLUDE (density) FROM {_histogram(_VALUES, "sensor, label", "30")}
    WHERE sensor IN ('temperature_motor', 'vibration_rms',
                     'rul_hours', 'hours_since_maintenance')"""

SCALING_HISTOGRAMS = f"""
    WITH chosen AS (SELECT * FROM {_CELLS} WHERE sensor IN ('vibration_rms', 'temperature_motor')),
    staged AS (
        SELECT * FROM (
            SELECT sensor, 'raw' AS stage, v FROM chosen
            UNION ALL
            SELECT sensor, 'scaled', coalesce(v, median(v) OVER (PARTITION BY sensor)) FROM chosen)
        WHERE v IS NOT NULL),
    scaling AS (
        SELECT sensor, stage, if(stage = 'raw', 0, avg(v)) AS m,
               if(stage = 'raw' OR min(v) = max(v), 1, stddev_pop(v)) AS s
        FROM staged GROUP BY sensor, stage)
    SELECT sensor, stage, bin, (h.bin_start - m) / s AS bin_start, h.bin_width / s AS bin_width, n,
           h.density * s AS density
    FROM {_histogram("staged", "sensor, stage", "40")} h JOIN scaling USING (sensor, stage)"""

CLASS_BOX_STATS = f"""
    WITH boxes AS (
        SELECT sensor, label, count(*) AS n, q1, quantile_cont(v, 0.5) AS median, q3,
               least(q1, min(v) FILTER (v >= low_fence)) AS whisker_low,
               greatest(q3, max(v) FILTER (v <= high_fence)) AS whisker_high,
               median - 1.57 * (q3 - q1) / sqrt(n) AS notch_low,
               median + 1.57 * (q3 - q1) / sqrt(n) AS notch_high
        FROM {_VALUES} JOIN {_fences("sensor, label")} USING (sensor, label)
        GROUP BY sensor, label, q1, q3)
    SELECT a.*, a.notch_low <= b.notch_high AND b.notch_low <= a.notch_high AS notches_overlap
    FROM boxes a LEFT JOIN boxes b ON a.sensor = b.sensor AND a.label <> b.label"""

CLASS_MEDIAN_GAP = f"""
    SELECT *, CASE WHEN gap_pct > 15 THEN 'large' WHEN gap_pct > 5 THEN 'moderate'
                   ELSE 'small' END AS gap_size,
           if(median_failing > median_healthy, 'up', 'down') AS direction,
           row_number() OVER (ORDER BY gap_pct DESC, sensor)::INT AS gap_rank
    FROM (
        SELECT sensor, median(v) FILTER (label = 0) AS median_healthy,
               median(v) FILTER (label = 1) AS median_failing,
               abs(median_failing - median_healthy) / if(median_healthy = 0, 1, abs(median_healthy))
                   * 100 AS gap_pct
        FROM {_VALUES} GROUP BY sensor)
    WHERE gap_pct IS NOT NULL"""

PAIR_CENTROIDS = _union(
    f"""SELECT '{x}' AS x_sensor, '{y}' AS y_sensor,
               count(*) FILTER (label = 0) AS n_healthy, count(*) FILTER (label = 1) AS n_failing,
               avg({x}) FILTER (label = 0) AS x_healthy, avg({y}) FILTER (label = 0) AS y_healthy,
               avg({x}) FILTER (label = 1) AS x_failing, avg({y}) FILTER (label = 1) AS y_failing,
               abs(x_failing - x_healthy) AS x_gap, abs(y_failing - y_healthy) AS y_gap
        FROM {READINGS} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in (
        ("vibration_rms", "temperature_motor"),
        ("rul_hours", "temperature_motor"),
        ("vibration_rms", "rul_hours"),
    )
)

IQR_OUTLIER_REPORT = f"""
    SELECT *, n_outliers > 100 AS notable,
           count(*) FILTER (advice = 'keep_signal') OVER () AS n_signal_sensors
    FROM (
        SELECT sensor, q1, q3, low_fence, high_fence, count(*) FILTER (is_outlier) AS n_outliers,
               100 * n_outliers / count(*) AS outlier_pct,
               coalesce(100 * avg(label) FILTER (is_outlier), 0) AS outlier_failure_pct,
               coalesce(100 * avg(label) FILTER (NOT is_outlier), 0) AS inlier_failure_pct,
               CASE WHEN n_outliers = 0 THEN 'no_outliers'
                    WHEN outlier_failure_pct > 1.5 * inlier_failure_pct THEN 'keep_signal'
                    WHEN outlier_failure_pct < 0.5 * inlier_failure_pct THEN 'check'
                    ELSE 'keep_neutral' END AS advice
        FROM {_FLAGGED} GROUP BY sensor, q1, q3, low_fence, high_fence)"""

_PRESENT = f"(SELECT * FROM {_FLAGGED} WHERE v IS NOT NULL)"
OUTLIER_HISTOGRAMS = f"""
    SELECT * EXCLUDE (density)
    FROM {_histogram(_PRESENT, "sensor, is_outlier", "if(is_outlier, 20, 40)")}"""

EXPLORATION_REPORT = f"""
    SELECT sensor, missing_pct, mean, std, median_healthy, median_failing, r AS target_r,
           {_STRENGTH} AS strength,
           row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, sensor)::INT AS signal_rank,
           n_outliers, n_outliers > 100 AS notable_outliers
    FROM (
        SELECT sensor, 100 * (1 - count(v) / nullif(count(label), 0)) AS missing_pct,
               avg(v) AS mean, stddev_samp(v) AS std,
               median(v) FILTER (label = 0) AS median_healthy,
               median(v) FILTER (label = 1) AS median_failing, {_pearson("v", "label")} AS r,
               count(*) FILTER (v < low_fence OR v > high_fence) AS n_outliers
        FROM {_CELLS} LEFT JOIN {_fences("sensor")} USING (sensor) GROUP BY sensor)"""

DASHBOARD_OVERVIEW = _union(
    f"""SELECT '{section}' AS section, {segment} AS segment, count(*) AS n_readings,
               count(*) FILTER (label = 1) AS n_failing, count(*) FILTER (label = 0) AS n_healthy,
               100 * avg(label) AS failure_pct, count(DISTINCT machine_id) AS n_machines
        FROM {READINGS} WHERE {segment} IS NOT NULL GROUP BY {keys}"""
    for section, segment, keys in (
        ("overall", "'all'", "()"),
        ("machine_type", "machine_type", "machine_type"),
        ("operating_mode", "operating_mode", "operating_mode"),
    )
)
