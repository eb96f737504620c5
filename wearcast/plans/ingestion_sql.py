"""DuckDB SQL equivalent of ``plans.ingestion``."""

from wearcast.plans.shared_sql import DECIMAL, SENSOR_NAMES

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_SENSORS = ", ".join(
    f"try_cast(f[{field_index}] AS DOUBLE) AS {sensor}"
    for field_index, sensor in enumerate(SENSOR_NAMES, start=5)
)

CLASSIFIED_LINES = rf"""(
    SELECT file_name, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts,
           try_cast(f[2] AS BIGINT) AS machine_id, f[3] AS machine_type, f[4] AS operating_mode,
           {_SENSORS}, try_cast(f[13] AS INT) AS failure_within_24h, f[14] AS failure_type,
           try_cast(f[15] AS DOUBLE) AS estimated_repair_cost,
           CASE WHEN coalesce(raw_line, '') = '' OR f[1] = 'timestamp' THEN 'skipped'
                WHEN len(f) = 15 AND array_to_string(raw_fields, ',') = raw_line
                     AND strftime(ts, '%Y-%m-%d %H:%M:%S') = f[1]
                     AND regexp_full_match(f[2], '[+-]?[0-9]+') AND machine_id IS NOT NULL
                     AND f[13] IN ('0', '1')
                     AND list_bool_and([x IS NULL OR regexp_full_match(x, {DECIMAL})
                                        AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                                        FOR x IN f[5:12] || [f[15]]])
                THEN 'loaded' ELSE 'rejected' END AS status
    FROM (
        SELECT *, regexp_extract_all(raw_line || ',', '({_FIELD}),', 1) AS raw_fields,
               [if(x[1] = '"', replace(x[2:-2], '""', '"'), x) FOR x IN raw_fields] AS unquoted,
               [if(x IN ('', 'NA', 'NaN', 'null'), NULL, x) FOR x IN unquoted] AS f
        FROM export_lines))"""

INGEST_READINGS_CSV = (
    f"SELECT * EXCLUDE (status) FROM {CLASSIFIED_LINES} WHERE status = 'loaded'"
)

_FIELD_ORDER = ", ".join(
    f"{column} NULLS FIRST"
    for column in (
        *("ts", "machine_id", "machine_type", "operating_mode", *SENSOR_NAMES),
        *("failure_within_24h", "failure_type", "estimated_repair_cost"),
    )
)

HISTORY_FROM_EXPORTS = f"""
    SELECT row_number() OVER (ORDER BY {_FIELD_ORDER}) AS reading_id, * EXCLUDE (file_name)
    FROM ({INGEST_READINGS_CSV})"""
