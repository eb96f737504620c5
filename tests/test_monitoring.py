"""Tests for the fleet and served-model monitoring jobs."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.support import (
    assert_same_rows,
    read_json,
    f1_score,
    frame,
    stack_vectors,
    modification_times,
    physical_plan,
)
from wearcast.models.forest_table import ForestTable
from wearcast.models.served import ServedInputs
from wearcast.operators.fleet import CustomScenario
from wearcast.operators.importance import Scorer
from wearcast.plans import monitoring
from wearcast.sources.tables import read_holdout, read_table

# Decision stumps that predict the learnable readings well and ignore all other served features.
STUMPS = [("rul_hours", -1.1, 0.95, 0.05), ("vibration_per_rpm", -0.2, 0.0, 0.6)]


def _holdout_vectors(spark, data_dir):
    inputs = ServedInputs.from_table(spark, data_dir)
    vectors = inputs.of_readings(read_holdout(spark, data_dir))
    return (
        vectors.select("reading_id", "label", "features"),
        inputs.preprocessor.feature_names,
    )


def test_chunked_forest_scores_match_unchunked(spark, awkward_data):
    vectors, feature_names = _holdout_vectors(spark, awkward_data)
    trees = read_table(spark, awkward_data, "served_trees")
    chunked_scores = ForestTable(trees, feature_names, chunk_nodes=3).score(vectors)
    assert_same_rows(chunked_scores, ForestTable(trees, feature_names).score(vectors))


@pytest.mark.parametrize("chunk_nodes", [5, 1000])
def test_forest_score_swaps_matches_generic_scorer(spark, awkward_data, chunk_nodes):
    vectors, feature_names = _holdout_vectors(spark, awkward_data)
    forest = ForestTable(
        read_table(spark, awkward_data, "served_trees"), feature_names, chunk_nodes
    )
    pairs = vectors.selectExpr(
        "*", "array_repeat(features[0], size(features)) AS donor"
    )
    actual = forest.score_swaps(pairs)
    expected = Scorer.score_swaps(forest, pairs)
    assert_same_rows(
        *(df.select("reading_id", "slot", "probability") for df in (actual, expected))
    )
    assert physical_plan(actual).count("ArrowEvalPython") == 1


def test_permutation_importance_is_close_to_numpy_reference(spark, tmp_path):
    trees = [
        (tree_id, samples.make_stump(*stump)) for tree_id, stump in enumerate(STUMPS)
    ]
    data_dir = samples.write_tables(
        tmp_path, **samples.learnable_tables() | {"served_trees": trees}
    )
    vectors, feature_names = _holdout_vectors(spark, data_dir)
    holdout = frame(vectors)
    features = pd.DataFrame(stack_vectors(holdout.features), columns=feature_names)

    def compute_f1(pdf: pd.DataFrame) -> float:
        leaves = [
            np.where(pdf[name] <= threshold, left, right)
            for name, threshold, left, right in STUMPS
        ]
        return f1_score(holdout.label, np.mean(leaves, axis=0))

    importance_df = monitoring.permutation_importance(spark, data_dir, tmp_path / "out")
    saved = pd.read_parquet(tmp_path / "out" / "permutation_importance").set_index(
        "feature"
    )
    rng = np.random.default_rng(0)
    used = [name for name, *_ in STUMPS]
    for name in used:
        permuted = (
            features.assign(**{name: rng.permutation(features[name])})
            for _ in range(200)
        )
        drops = compute_f1(features) - np.array([compute_f1(pdf) for pdf in permuted])
        assert saved.importance[name] == pytest.approx(
            drops.mean(), abs=5 * drops.std() / 10**0.5
        )
        assert 0.3 < saved.importance_std[name] / drops.std() < 2
    assert set(saved.base_f1) == {compute_f1(features)}
    assert (saved.drop(used).importance == 0).all()
    assert list(saved.sort_values("importance_rank").index) == used + sorted(
        saved.drop(used).index
    )
    assert saved.family[[*used, "rpm"]].tolist() == ["other", "engineered", "physical"]
    assert_same_rows(monitoring.permutation_importance(spark, data_dir), importance_df)


def test_rescoring_overwrites_only_target_month_partition(
    spark, awkward_data, tmp_path
):
    n_rows = monitoring.score_reading_history(
        spark, awkward_data, tmp_path, threshold=1
    ).count()
    mtimes_before = modification_times(tmp_path / "scores" / "month=2024-04")
    rescored_df = monitoring.score_reading_history(
        spark, awkward_data, tmp_path, month="2024-03", threshold=0
    )
    scores = frame(rescored_df)
    in_march = scores.ts.dt.strftime("%Y-%m") == "2024-03"
    assert len(scores) == n_rows and (scores.prediction == in_march).all()
    assert (
        len(pd.read_parquet(tmp_path / "scores" / "month=2024-03"))
        == in_march.sum()
        > 0
    )
    assert modification_times(tmp_path / "scores" / "month=2024-04") == mtimes_before


@pytest.mark.parametrize(("month", "ids"), [(None, [1, 2]), ("2024-03", [2])])
def test_rescoring_removes_stale_scores_for_empty_month(spark, tmp_path, month, ids):
    for ts, target_month in ((datetime(2024, 3, 1), None), (samples.START_TIME, month)):
        readings = [samples.make_reading(1, ts=ts), samples.make_reading(2)]
        data_dir = samples.write_tables(
            tmp_path, readings=readings, **samples.SERVED_MODEL
        )
        scores = monitoring.score_reading_history(
            spark, data_dir, tmp_path / "out", month=target_month
        )
    assert sorted(frame(scores).reading_id) == ids


def test_scenarios_override_only_specified_sensors(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, readings=[samples.make_reading(1)], **samples.SERVED_MODEL
    )
    custom_scenario = CustomScenario(rul_hours=1.0, machine_type="Robotic Arm")
    scenarios_df = monitoring.what_if_scenarios(
        spark, data_dir, conditions=custom_scenario
    )
    baseline_probability = round((0.01713 + 0.00317 + 0.01219 + 0.13112) / 4, 4)
    assert dict(scenarios_df.select("scenario", "probability_failure").collect()) == {
        **dict.fromkeys(["as_measured", "healthy", "watch"], baseline_probability),
        "critical": round((0.99131 + 0.97113 + 0.01219 + 0.13112) / 4, 4),
        "custom": round((0.99131 + 0.00317 + 0.93171 + 0.13112) / 4, 4),
    }


def test_episodes_split_on_healthy_reading_long_gap_or_machine_change(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # (machine_id, hour, label, rul_hours); the model raises an alarm when rul_hours <= 20.
    timeline = [
        (1, 0, 1, 50),
        (1, 1.5, 1, 5),
        (1, 25.5, 1, 50),
        (1, 49.6, 1, 50),
        (1, 50, 0, 5),
    ]
    timeline += [(1, 50, 1, 5), (2, 50, 1, 5), *[(3, 0, 1, 50)] * 30]
    start = datetime(2024, 9, 7)
    readings = [
        samples.make_reading(
            n, label, machine_id=machine, ts=start + timedelta(hours=h), rul_hours=rul
        )
        for n, (machine, h, label, rul) in enumerate(timeline)
    ]
    data_dir = samples.write_tables(tmp_path, readings=readings, **samples.SERVED_MODEL)
    episodes = monitoring.failure_episode_detection(session, data_dir).sort(
        "first_reading_id"
    )
    actual = episodes.select(
        "first_reading_id", "n_readings", "n_alarms", "warning_hours"
    ).collect()
    assert actual == [
        (0, 3, 1, 24),
        (3, 1, 0, None),
        (5, 1, 1, 0),
        (6, 1, 1, 0),
        (7, 30, 0, None),
    ]
    zero_threshold_episodes = monitoring.failure_episode_detection(
        spark, data_dir, threshold=0
    )
    assert not frame(zero_threshold_episodes).is_missed.any()


def test_monthly_drift_matches_hand_computed_values(spark, tmp_path):
    readings = [
        samples.make_reading(n, rpm=rpm, machine_type="CNC" if n else "Pump")
        for n, rpm in enumerate([100, 200, 300, 400, None])
    ]
    month_rpms = [(1, 400), (1, 500), (1, None), (2, 50), (2, 200), (3, -1)]
    requests = [
        (n, datetime(2025, m, 1), 1, samples.payload(rpm=v))
        for n, (m, v) in enumerate(month_rpms)
    ]
    data_dir = samples.write_tables(
        tmp_path, readings=readings, predict_requests=requests + requests[:1]
    )
    drift = frame(monitoring.input_drift_report(spark, data_dir)).set_index(
        ["month", "feature"]
    )
    assert len(drift) == 2 * 13
    assert drift.loc["2025-01", "rpm"].tolist() == pytest.approx(
        [5, 3, 20, 100 / 3, 0.75]
    )
    assert drift.loc["2025-02", "rpm"].tolist() == pytest.approx([5, 2, 20, 0, 0.5])
    february = drift.distance["2025-02"]
    assert (february.machine_type, february.rul_hours) == pytest.approx((0.8, 0))


def test_saved_alert_counts_match_alerts(spark, awkward_data, tmp_path):
    alerts = frame(monitoring.maintenance_alerts(spark, awkward_data, tmp_path))
    keys = ["machine_id", "rule_name"]
    saved = pd.read_parquet(tmp_path / "alert_counts").set_index(keys).n_alerts
    assert saved.to_dict() == alerts.groupby(keys).size().to_dict()


def test_model_card_file_includes_input_schema(spark, awkward_data, tmp_path):
    row = monitoring.model_card(spark, awkward_data, tmp_path).first().asDict()
    card = read_json(tmp_path / "model_card.json")
    assert {name: card[name] for name in row} == row
    assert card["feature_names"][0] == "rul_hours"
    assert card["valid_operating_modes"] == ["idle", "normal", "peak"]
    assert card["sensor_rules"]["rpm"] == {"low": 0, "high": 5000, "required": False}
