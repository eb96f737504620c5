"""DuckDB SQL reference queries for the jobs in ``plans.scoring``."""

from wearcast.plans.shared_sql import (
    DECIMAL,
    FEATURE_LIST,
    RECOMMENDATION,
    RISK_LEVEL,
    SENSOR_LIST,
    served_values,
    with_engineered_features,
    with_served_probability,
)

# Validation rules for request fields.
_RANGES = {
    "vibration_rms": "0 AND 15",
    "temperature_motor": "20 AND 120",
    "current_phase_avg": "0 AND 50",
    "pressure_level": "0 AND 100",
    "rpm": "0 AND 5000",
    "hours_since_maintenance": "0 AND 10000",
    "ambient_temp": "-20 AND 60",
    "rul_hours": "0 AND 500",
}
_ALLOWED_VALUES = {
    "machine_type": "'CNC', 'Pump', 'Compressor', 'Robotic Arm'",
    "operating_mode": "'idle', 'normal', 'peak'",
}
_OPTIONAL_FIELDS = "'current_phase_avg', 'pressure_level', 'rpm'"

# DuckDB accepts trailing commas, NaN and Infinity in JSON, so reject them outside string literals.
_STRICT_PAYLOAD = r"""
    CASE WHEN json_valid(payload) AND NOT regexp_matches(
             regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
         THEN payload::JSON END"""


def _json_field(name: str) -> str:
    """Build SQL for the last value of a key in the JSON object ``doc``; JSON null becomes NULL."""
    index = f"list_position(list_reverse(json_keys(doc)), '{name}')"
    return f"nullif(list_reverse(json_extract(doc, '$.*'))[{index}]::VARCHAR, 'null')::JSON"


def _parse_and_validate(relation: str) -> str:
    """Build SQL that parses the JSON in ``doc`` into typed fields, ``errors`` and ``is_valid``."""
    fields = ", ".join(
        f"{_json_field(name)} AS j_{name}" for name in (*_RANGES, *_ALLOWED_VALUES)
    )
    value_exprs = (
        [
            f"""CASE WHEN regexp_full_match(j_{name} ->> '$', {DECIMAL})
                 THEN try_cast(j_{name} ->> '$' AS DOUBLE) END AS {name}"""
            for name in _RANGES
        ]
        + [
            f"CASE WHEN json_type(j_{name}) = 'VARCHAR' THEN j_{name} ->> '$' END AS {name}"
            for name in _ALLOWED_VALUES
        ]
    )
    error_exprs = (
        [
            f"""'{name}:' || CASE
                WHEN j_{name} IS NULL THEN if('{name}' IN ({_OPTIONAL_FIELDS}), NULL, 'missing')
                WHEN {name} IS NULL THEN 'not_number'
                WHEN {name} NOT BETWEEN {bounds} THEN 'out_of_range' END"""
            for name, bounds in _RANGES.items()
        ]
        + [
            f"""'{name}:' || CASE WHEN j_{name} IS NULL THEN 'missing'
                WHEN {name} IN ({choices}) THEN NULL ELSE 'unknown_value' END"""
            for name, choices in _ALLOWED_VALUES.items()
        ]
    )
    return f"""(
        SELECT *, {", ".join(value_exprs)},
               if(json_type(doc) = 'OBJECT', list_sort(list_distinct([{", ".join(error_exprs)}])),
                  ['payload:malformed']) AS errors,
               len(errors) = 0 AS is_valid
        FROM (SELECT *, {fields} FROM {relation}))"""


REQUESTS = _parse_and_validate(
    f"(SELECT DISTINCT *, {_STRICT_PAYLOAD} AS doc FROM predict_requests)"
)
VALID_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE is_valid)"
_REQUEST_FEATURES = with_engineered_features(VALID_REQUESTS, "coalesce(rpm, 1)")
SCORED_REQUESTS = with_served_probability(_REQUEST_FEATURES, "request_id")

_BATCHES = f"""(
    SELECT batch_id, CASE WHEN json_type(machines) = 'ARRAY' THEN json_extract(machines, '$[*]') END
               AS elements
    FROM (SELECT batch_id, {_json_field("machines")} AS machines
          FROM (SELECT DISTINCT batch_id, {_STRICT_PAYLOAD} AS doc FROM batch_requests)))"""
_ITEMS = _parse_and_validate(
    f"""(SELECT batch_id, (generate_subscripts(elements, 1) - 1)::INT AS item_no,
                unnest(elements) AS doc FROM {_BATCHES})"""
)
_VALID_BATCH_ITEMS = (
    f"(SELECT * FROM {_ITEMS} QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id))"
)
_SCORED_ITEMS = with_served_probability(
    with_engineered_features(_VALID_BATCH_ITEMS, "coalesce(rpm, 1)"),
    "batch_id, item_no",
)

VALIDATE_REQUESTS = f"SELECT request_id, is_valid, errors FROM {REQUESTS}"

SERVING_FEATURES = f"""
    SELECT request_id, {FEATURE_LIST}, machine_type, operating_mode FROM {_REQUEST_FEATURES}"""

TOP_RISK_FACTORS = f"""
    SELECT request_id, factor_rank, feature, round(importance, 4) AS importance,
           round(served_value, 3) AS served_value
    FROM {served_values(_REQUEST_FEATURES, "request_id")}
    JOIN (SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS factor_rank
          FROM served_features) USING (feature)
    WHERE factor_rank <= 5"""

SCORE_SINGLE_REQUESTS = f"""
    SELECT request_id, (p >= 0.05)::INT AS prediction, round(p, 4) AS probability_failure,
           {RISK_LEVEL}, 0.05::DOUBLE AS threshold_used, {RECOMMENDATION}
    FROM {SCORED_REQUESTS}"""

TRAIN_SERVE_SKEW = f"""
    SELECT request_id, trained.p AS training_probability, served.p AS serving_probability,
           (trained.p >= 0.05) <> (served.p >= 0.05) AS prediction_flips
    FROM {with_served_probability(with_engineered_features(VALID_REQUESTS), "request_id")} trained
    JOIN {SCORED_REQUESTS} served USING (request_id)
    WHERE served.rpm IS NULL"""

FLATTEN_BATCH_REQUESTS = f"""
    SELECT batch_id, item_no, {SENSOR_LIST}, machine_type, operating_mode, is_valid FROM {_ITEMS}"""

SCORE_BATCH_REQUESTS = f"""
    SELECT batch_id, item_no, (p >= 0.05)::INT AS prediction, round(p, 4) AS probability_failure,
           {RISK_LEVEL}, {RECOMMENDATION}
    FROM {_SCORED_ITEMS}"""

BATCH_REQUEST_SUMMARY = f"""
    SELECT batch_id,
           CASE WHEN elements IS NULL THEN 'malformed' WHEN bad > 0 THEN 'invalid'
                ELSE 'scored' END AS status,
           len(elements) AS total, if(elements IS NULL, NULL, coalesce(bad, 0)) AS n_invalid,
           if(status = 'scored', coalesce(flagged, 0), NULL) AS at_risk, total - at_risk AS safe
    FROM {_BATCHES}
    LEFT JOIN (SELECT batch_id, count(*) FILTER (NOT is_valid) AS bad
               FROM {_ITEMS} GROUP BY batch_id) USING (batch_id)
    LEFT JOIN (SELECT batch_id, count(*) FILTER (p >= 0.05) AS flagged
               FROM {_SCORED_ITEMS} GROUP BY batch_id) USING (batch_id)"""
