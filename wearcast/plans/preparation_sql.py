"""DuckDB SQL reference queries for the ``plans.preparation`` results that involve no randomness."""

from wearcast.plans.shared_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    HISTORY_FEATURES,
    HOLDOUT_FEATURES,
    READINGS,
    unpivot,
)

_CATEGORIES = ("machine_type", "operating_mode")
_ROW_COLUMNS = "split, reading_id, label"

_PREPROCESSOR_CTES = f"""
    both_splits AS (
        SELECT 'train' AS split, * FROM {HISTORY_FEATURES}
        UNION ALL SELECT 'test', * FROM {HOLDOUT_FEATURES}),
    numbers AS {unpivot("both_splits", FEATURE_NAMES, _ROW_COLUMNS)},
    texts AS {unpivot("both_splits", _CATEGORIES, _ROW_COLUMNS)},
    medians AS (
        SELECT sensor, coalesce(median(v), 0) AS fill_value
        FROM numbers WHERE split = 'train' GROUP BY sensor),
    filled AS (SELECT *, coalesce(v, fill_value) AS x FROM numbers JOIN medians USING (sensor)),
    scaling AS (
        SELECT sensor, slot, fill_value, avg(x) AS center,
               if(min(x) = max(x), 1, stddev_pop(x)) AS spread
        FROM filled WHERE split = 'train' GROUP BY ALL),
    levels AS (
        SELECT sensor, slot, v AS level,
               row_number() OVER (PARTITION BY sensor ORDER BY count(*) DESC, v) = 1 AS is_commonest
        FROM texts WHERE split = 'train' AND v IS NOT NULL GROUP BY sensor, slot, v),
    flags AS (
        SELECT {_ROW_COLUMNS},
               coalesce(list(flag ORDER BY level)
                   FILTER (sensor = 'machine_type' AND level IS NOT NULL), []) AS type_flags,
               coalesce(list(flag ORDER BY level)
                   FILTER (sensor = 'operating_mode' AND level IS NOT NULL), []) AS mode_flags
        FROM (SELECT *, coalesce(v = level, is_commonest)::INT AS flag
              FROM texts LEFT JOIN levels USING (sensor, slot))
        GROUP BY ALL),
    vectors AS (
        SELECT {_ROW_COLUMNS}, scaled || type_flags::DOUBLE[] || mode_flags::DOUBLE[] AS features
        FROM (SELECT {_ROW_COLUMNS}, list((x - center) / spread ORDER BY slot) AS scaled
              FROM filled JOIN scaling USING (sensor, slot) GROUP BY ALL)
        JOIN flags USING ({_ROW_COLUMNS}))"""

_CLASS_SIZES = f"""(
    SELECT count(*) AS n, count(*) FILTER (label = 0) AS h, count(*) FILTER (label = 1) AS f
    FROM {READINGS})"""

ENGINEER_FEATURES = f"""
    SELECT reading_id, {FEATURE_LIST}, machine_type, operating_mode, label
    FROM {HISTORY_FEATURES}"""

SPLIT_REPORT = f"""
    SELECT split, n_readings, n_readings - n_failing AS n_healthy, n_failing,
           100 * n_failing / nullif(n_readings, 0) AS failure_pct
    FROM (
        SELECT unnest(['train', 'test']) AS split, unnest([n - t, t]) AS n_readings,
               unnest([f - tf, tf]) AS n_failing
        FROM (SELECT *, ceil(n / 5)::BIGINT AS t,
                     coalesce(floor(f * t / nullif(n, 0) + 0.5), 0)::BIGINT AS tf
              FROM {_CLASS_SIZES}))"""

FIT_PREPROCESSOR = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT sensor AS feature, slot, coalesce(fill_value, 0) AS fill_value,
           coalesce(center, 0) AS center, coalesce(spread, 1) AS spread
    FROM (SELECT unnest({list(FEATURE_NAMES)}) AS sensor, unnest(range(11))::INT AS slot)
    LEFT JOIN scaling USING (sensor, slot)
    UNION ALL
    SELECT sensor || '_' || level, (10 + row_number() OVER (ORDER BY slot, level))::INT,
           is_commonest::DOUBLE, 0, 1
    FROM levels"""

_IMPUTED_NUMERIC_COLUMNS = ", ".join(
    f"coalesce({name}, (SELECT fill_value FROM medians WHERE sensor = '{name}')) AS {name}"
    for name in FEATURE_NAMES
)
_IMPUTED_CATEGORICAL_COLUMNS = ", ".join(
    f"coalesce({c}, (SELECT level FROM levels WHERE sensor = '{c}' AND is_commonest)) AS {c}"
    for c in _CATEGORIES
)
IMPUTE_MISSING_VALUES = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT split, reading_id, {_IMPUTED_NUMERIC_COLUMNS}, {_IMPUTED_CATEGORICAL_COLUMNS} FROM both_splits"""

ONE_HOT_ENCODE = f"WITH {_PREPROCESSOR_CTES} SELECT * EXCLUDE (label) FROM flags"

PREPROCESS_FEATURES = f"WITH {_PREPROCESSOR_CTES} SELECT * FROM vectors"

FOLD_REPORT = f"""
    SELECT fold, count(*) AS n_readings, count(*) FILTER (label = 1) AS n_failing,
           100 * avg(label) AS failure_pct
    FROM (SELECT label, ((row_number() OVER (ORDER BY label) - 1) % 5 + 1)::INT AS fold
          FROM {READINGS})
    GROUP BY fold"""

RESAMPLING_REPORT = f"""
    SELECT strategy, n_healthy + n_failing AS n_rows, n_healthy, n_failing,
           100 * n_failing / nullif(n_rows, 0) AS failure_pct
    FROM (
        SELECT strategy, coalesce(per_class, h) AS n_healthy, coalesce(per_class, f) AS n_failing
        FROM (
            SELECT *, unnest(['baseline', 'over_sampling', 'smote', 'under_sampling']) AS strategy,
                   unnest([NULL, if(least(h, f) > 0, greatest(h, f), NULL),
                           if(least(h, f) > 1, greatest(h, f), NULL),
                           nullif(least(h, f), 0)]) AS per_class
            FROM {_CLASS_SIZES}))"""

BALANCED_CLASS_WEIGHTS = f"""
    SELECT reading_id, label, count(*) OVER ()
               / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
    FROM {READINGS}"""

MINORITY_NEIGHBOURS = f"""
    WITH {_PREPROCESSOR_CTES},
    minority AS MATERIALIZED (
        SELECT * FROM vectors
        WHERE split = 'train' AND label = (SELECT (f <= h)::INT FROM {_CLASS_SIZES})),
    nearest AS (
        SELECT a.reading_id, min({{'distance': list_distance(a.features, b.features),
                                  'id': b.reading_id}}, 5) AS found
        FROM minority a JOIN minority b ON a.reading_id <> b.reading_id GROUP BY a.reading_id)
    SELECT reading_id, generate_subscripts(found, 1)::INT AS neighbour_rank,
           unnest(found).id AS neighbour_id, unnest(found).distance AS distance
    FROM nearest"""
