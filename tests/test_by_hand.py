"""Test reports against hand-computed values on small input tables."""

import math
from datetime import datetime

import pytest

from tests import samples
from wearcast.catalog import JOBS
from wearcast.operators.evaluation import with_rates
from wearcast.runtime import create_local_dataframe

# Five healthy readings and four failing ones; the last has a null vibration value.
VIBRATIONS = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 31.0, None]
READINGS = [
    samples.make_reading(
        n,
        int(n >= 5),
        ts=datetime(2024, 1 + n // 6, 9 - n),
        machine_id=n % 2,
        machine_type="Press" if n >= 4 else "Pump",
        operating_mode="peak" if n % 2 else "idle",
        vibration_rms=vibration,
        temperature_motor=50.0 + 10 * n,
        ambient_temp=10.0 * n - 7 * (n >= 5),
        rul_hours=10.0 if n >= 8 else 80.0,
    )
    for n, vibration in enumerate(VIBRATIONS)
]
SCORES = [
    (1, 0.9),
    (1, 0.6),
    (1, 0.305),
    (0, 0.7),
    (0, 0.205),
    (0, 0.1),
    (0, 0.01),
    (1, None),
]
# True positives out of the four failing samples in each fold.
TRUE_POSITIVES_BY_FOLD = {1: 3, 2: 4, 3: 0, 4: 3, 5: 4}

VIBRATION_FILTER = "sensor = 'vibration_rms'"
CASES = [
    (
        "describe_sensors",
        VIBRATION_FILTER,
        {"n": 8, "mean": 7.5, "q1": 2.75, "median": 4.5, "q3": 6.5},
    ),
    (
        "category_value_counts",
        "category = 'Press'",
        {"n": 5, "share_pct": 500 / 9, "count_rank": 1},
    ),
    ("earliest_readings", "reading_id < 2", {"reading_id": 1}),
    (
        "leakage_purity_scan",
        "column_name = 'machine_type'",
        {"n_pure_rows": 4, "leaks": False},
    ),
    (
        "failure_rate_by_type",
        "machine_type = 'Press'",
        {"failure_pct": 80, "rate_rank": 2},
    ),
    ("failure_rate_by_mode", "operating_mode = 'peak'", {"risk_share_pct": 5000 / 90}),
    (
        "failure_rate_pivot",
        "machine_type = 'Press'",
        {"idle_pct": 200 / 3, "normal_pct": None},
    ),
    (
        "monthly_failure_rate",
        "month = '2024-02'",
        {"n_failing": 3, "mean_monthly_pct": 700 / 12},
    ),
    (
        "correlation_matrix",
        "column_a = 'temperature_motor' AND column_b = 'failure_within_24h'",
        {"n_pairs": 9, "r": math.sqrt(3) / 2, "collinear": False},
    ),
    (
        "engineered_feature_gain",
        "feature = 'temp_relative'",
        {"feature_r": 1, "gain_pct": 200 / math.sqrt(3) - 100},
    ),
    (
        "class_box_stats",
        f"{VIBRATION_FILTER} AND label = 1",
        {
            "q1": 7,
            "q3": 19.5,
            "whisker_high": 31,
            "notch_low": 8 - 1.57 * 12.5 / math.sqrt(3),
        },
    ),
    (
        "class_median_gap",
        VIBRATION_FILTER,
        {"gap_pct": 500 / 3, "gap_size": "large", "direction": "up"},
    ),
    (
        "pair_centroids",
        "x_sensor = 'vibration_rms' AND y_sensor = 'temperature_motor'",
        {"n_failing": 3, "x_gap": 12, "y_healthy": 70, "y_failing": 110},
    ),
    (
        "iqr_outlier_report",
        VIBRATION_FILTER,
        {"high_fence": 12.125, "outlier_pct": 100 / 9, "inlier_failure_pct": 200 / 7},
    ),
    (
        "class_density_histograms",
        f"{VIBRATION_FILTER} AND label = 1 AND bin = 4",
        {"bin_start": 8, "n": 1, "density": 2 / 3},
    ),
    (
        "key_sensor_histograms",
        f"{VIBRATION_FILTER} AND label = 0 AND bin = 29",
        {"bin_width": 4 / 30, "n": 1},
    ),
    (
        "scaling_histograms",
        f"{VIBRATION_FILTER} AND stage = 'scaled' AND bin = 4",
        {"n": 2},
    ),
    (
        "outlier_histograms",
        f"{VIBRATION_FILTER} AND is_outlier AND n > 0",
        {"bin": 10, "bin_start": 31},
    ),
    ("split_report", "split = 'test'", {"n_readings": 2, "n_failing": 1}),
    ("fit_preprocessor", "slot = 0", {"fill_value": 4.5, "center": 64.5 / 9}),
    (
        "threshold_metrics",
        "setting = 'production'",
        {"tp": 3, "fp": 3, "tn": 1, "f1": 2 / 3},
    ),
    (
        "per_class_report",
        "entry = 'macro_avg'",
        {"recall": 17 / 24, "support": 7, "accuracy": 5 / 7},
    ),
    ("decision_thresholds", "policy = 'best_f1'", {"threshold": 0.21, "f1": 6 / 7}),
    (
        "decision_thresholds",
        "policy = 'recall_highest'",
        {"threshold": 0.3, "fell_back": False},
    ),
    ("cv_metric_summary", "metric = 'recall'", {"mean": 0.7, "std": math.sqrt(0.135)}),
    (
        "cv_box_stats",
        "metric = 'recall'",
        {"q1": 0.75, "q3": 1, "whisker_low": 0.75, "n_fliers": 1},
    ),
    (
        "fleet_risk_ranking",
        "priority = 1",
        {"reading_id": 6, "probability_failure": 0.2829},
    ),
    (
        "monthly_model_quality",
        "month = '2024-01'",
        {"tp": 1, "fp": 2, "fn": 0, "tn": 3},
    ),
    (
        "train_serve_skew",
        "prediction_flips",
        {"training_probability": 0.0409025, "serving_probability": 0.2828925},
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        readings=READINGS,
        holdout_readings=READINGS,
        model_scores=[(n, "only", *score) for n, score in enumerate(SCORES)],
        cv_scores=[
            (4 * fold + n, "only", fold, 1, float(n < true_positives))
            for fold, true_positives in TRUE_POSITIVES_BY_FOLD.items()
            for n in range(4)
        ],
        predict_requests=[(1, samples.START_TIME, 1, samples.payload("rpm"))],
        **samples.SERVED_MODEL,
    )


@pytest.mark.parametrize(
    ("name", "which", "expected"), CASES, ids=[case[0] for case in CASES]
)
def test_report_matches_hand_computed_values(spark, data_dir, name, which, expected):
    (row,) = JOBS[name](spark, data_dir).where(which).collect()
    assert {column: row[column] for column in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    ("counts", "rates"),
    [
        # Confusion matrix counts from earlier fits, with their accuracy, precision, recall and F1.
        (
            (647, 277, 65, 3820),
            (0.928883343731, 0.700216450216, 0.908707865169, 0.790953545232),
        ),
        (
            (707, 6, 5, 4091),
            (0.997712622167, 0.991584852735, 0.992977528090, 0.992280701754),
        ),
        (
            (705, 6, 7, 4091),
            (0.997296735288, 0.991561181435, 0.990168539326, 0.990864371047),
        ),
    ],
)
def test_computes_rates_from_confusion_counts(spark, counts, rates):
    row = with_rates(
        create_local_dataframe(spark, [counts], "tp int, fp int, fn int, tn int")
    ).first()
    assert (row.accuracy, row.precision, row.recall, row.f1) == pytest.approx(
        rates, abs=1e-12
    )
