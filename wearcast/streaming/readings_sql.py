"""DuckDB SQL equivalents of the final outputs of the ``streaming.readings`` jobs."""

from wearcast.plans.ingestion_sql import CLASSIFIED_LINES
from wearcast.plans.monitoring_sql import MAINTENANCE_ALERTS
from wearcast.plans.shared_sql import READINGS, SENSOR_NAMES, unpivot

STREAM_INGEST_EXPORTS = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'skipped') AS n_skipped,
           count(*) FILTER (status = 'rejected') AS n_rejected,
           count(*) FILTER (status = 'loaded') AS n_loaded,
           min(ts) FILTER (status = 'loaded') AS first_ts,
           max(ts) FILTER (status = 'loaded') AS last_ts
    FROM {CLASSIFIED_LINES} GROUP BY file_name"""

STREAM_DAILY_FAILURE_RATE = f"""
    SELECT ts::DATE AS day, machine_type, count(*) AS n_readings,
           count(*) FILTER (label = 1) AS n_failing, 100 * avg(label) AS failure_pct
    FROM {READINGS} WHERE machine_type IS NOT NULL GROUP BY ALL"""

STREAM_MAINTENANCE_ALERTS = f"""
    SELECT machine_id, rule_name, ts::DATE AS day, count(*) AS n_readings,
           min(ts) AS first_ts, max(ts) AS last_ts,
           if(rule_name = 'low_life', min(observed), max(observed)) AS worst_value
    FROM ({MAINTENANCE_ALERTS}) WHERE rule_name <> 'high_vibration'
    GROUP BY machine_id, rule_name, day"""

STREAM_SENSOR_DROPOUTS = f"""
    SELECT machine_id, sensor, count(*) AS n_readings, count(*) - count(v) AS n_missing,
           100 * n_missing / n_readings AS missing_pct, n_missing * 20 > n_readings AS above_limit,
           max(ts) FILTER (v IS NOT NULL) AS last_seen
    FROM {unpivot(READINGS, SENSOR_NAMES, "machine_id, ts")} GROUP BY machine_id, sensor"""
