"""DuckDB SQL equivalents of the final outputs of the ``streaming.requests`` jobs."""

from wearcast.plans.scoring_sql import SCORE_SINGLE_REQUESTS, SCORED_REQUESTS
from wearcast.plans.shared_sql import RISK_LEVEL

STREAM_SCORE_REQUESTS = f"""
    SELECT request_id, if(prediction IS NULL, 'rejected', 'scored') AS status, prediction,
           probability_failure, risk_level, recommendation
    FROM (SELECT DISTINCT request_id FROM predict_requests)
    LEFT JOIN ({SCORE_SINGLE_REQUESTS}) USING (request_id)"""

STREAM_MACHINE_RISK_STATE = f"""
    SELECT machine_id, request_id, sent_at, round(p, 4) AS probability_failure,
           (p >= 0.05)::INT AS prediction, {RISK_LEVEL}
    FROM {SCORED_REQUESTS} WHERE machine_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY machine_id ORDER BY sent_at DESC, request_id DESC) = 1"""
