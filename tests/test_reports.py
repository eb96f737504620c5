"""Tests for saved report tables and evaluation metrics that reference SQL alone cannot verify."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_rows, frame, run_sql
from wearcast.operators import evaluation as measuring
from wearcast.operators.evaluation import model_metrics
from wearcast.plans import evaluation, evaluation_sql, exploration, exploration_sql


def test_ranking_metrics_match_hand_computed_values(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.7, 0), (0.4, 1), (0.2, 0), (0.1, 0)]
    scores = spark.createDataFrame(rows, "probability double, label int")
    for same_ranking_df in (
        scores,
        scores.withColumn("probability", F.pow("probability", 40)),
    ):
        metrics = model_metrics(same_ranking_df, []).first()
        assert metrics.roc_auc == pytest.approx((4 + 3.5 + 2) / 12)
        assert metrics.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_approximate_ranking_metrics_are_within_tolerance(
    spark, request, monkeypatch, tables
):
    monkeypatch.delattr(measuring, "running_totals")
    data_dir = request.getfixturevalue(tables)
    exact = (
        run_sql(data_dir, evaluation_sql.RANKING_METRICS)
        .to_pandas()
        .set_index("model_name")
    )
    approx = frame(evaluation.ranking_metrics_approx(spark, data_dir)).set_index(
        "model_name"
    )
    tolerances = {"n_scored": 0, "n_failing": 0, "roc_auc": 0.001, "pr_auc": 0.0025}
    for name, tolerance in tolerances.items():
        expected = pytest.approx(exact[name].to_dict(), abs=tolerance, nan_ok=True)
        assert approx[name].to_dict() == expected


def test_constant_sensor_has_zero_variance_across_multiple_files(spark, tmp_path):
    start = 0
    for size in (11, 49, 22, 98, 44, 103):
        ids = range(start, start := start + size)
        readings = [
            samples.make_reading(n, n % 2, rpm=0.1, ambient_temp=1.0, rul_hours=n)
            for n in ids
        ]
        data_dir = samples.append_table_file(tmp_path, "readings", readings)
    correlations_df = exploration.target_correlation(spark, data_dir).where(
        "r IS NOT NULL"
    )
    assert frame(correlations_df).feature.tolist() == ["rul_hours"]
    assert frame(exploration.sensor_separability(spark, data_dir)).sensor.tolist() == [
        "rul_hours"
    ]


def test_models_with_identical_scores_tie_regardless_of_summation_order(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_scores = list(enumerate(samples.edge_case_scores()[:400]))
    rows = [
        (n, name, label, p)
        for name in "abcdefgh"
        for n, (_, label, p) in indexed_scores
    ]
    leaders = evaluation.metric_leaders(
        session, samples.write_tables(tmp_path, model_scores=rows)
    )
    assert frame(leaders).model_name.tolist() == ["a"] * 6


def test_comparison_is_saved_as_text_with_three_decimals(spark, awkward_data, tmp_path):
    comparison_df = evaluation.model_comparison_table(spark, awkward_data, tmp_path)
    row = comparison_df.where("model_name = 'crowded'").first()
    saved = pd.read_parquet(tmp_path / "comparison").set_index("model_name")
    assert saved.roc_auc["crowded"] == f"{row.roc_auc:.3f}"
    assert saved.cv_f1["crowded"] == f"{row.cv_f1_mean:.3f}+/-{row.cv_f1_std:.3f}"
    assert saved.roc_auc["only healthy"] is None and saved.cv_f1["smooth"] is None


def test_exploration_report_overwrites_existing_tables(
    spark, bare_data, awkward_data, tmp_path
):
    for data_dir in (bare_data, awkward_data):
        exploration.exploration_report(spark, data_dir, tmp_path)
    paths_with_sql = [
        path
        for path in tmp_path.iterdir()
        if hasattr(exploration_sql, path.name.upper())
    ]
    assert len(paths_with_sql) == 20
    for path in paths_with_sql:
        expected = run_sql(awkward_data, getattr(exploration_sql, path.name.upper()))
        assert_same_rows(spark.read.parquet(str(path)), expected)
    assert len(pd.read_parquet(tmp_path / "pair_scatter_sample")) > 0


def test_exploration_report_scans_readings_at_most_nine_times(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, readings=samples.learnable_readings(range(1201))
    )
    store = spark._jsparkSession.sharedState().statusStore()
    exploration.exploration_report(spark, data_dir, tmp_path / "out")
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = store.executionsList().takeRight(60).iterator()
    rows_read = 0
    while executions.hasNext():
        execution_id = executions.next().executionId()
        graph = store.planGraph(execution_id).makeDotFile(
            store.executionMetrics(execution_id)
        )
        rows_read += 1201 * len(
            re.findall(r"Scan parquet[^\n]*output rows: 1,201", graph)
        )
    assert 1201 <= rows_read <= 9 * 1201


def test_dashboard_refresh_removes_stale_data(spark, bare_data, awkward_data, tmp_path):
    exploration.dashboard_overview(spark, awkward_data, tmp_path)
    assert len(pd.read_parquet(tmp_path / "histograms")) == 4 * 2 * 30
    assert len(pd.read_parquet(tmp_path / "overview" / "section=operating_mode")) == 4
    exploration.dashboard_overview(spark, bare_data, tmp_path)
    assert pd.read_parquet(tmp_path / "overview").segment.tolist() == ["all"]
    assert pd.read_parquet(tmp_path / "histograms").empty
