"""Tests for the physical plan properties that jobs need to scale to much larger inputs."""

import re
from types import SimpleNamespace

import pytest

from tests import samples
from tests.support import physical_plan
from wearcast import runtime
from wearcast.catalog import JOBS
from wearcast.models.served import ServedModel
from wearcast.sources.tables import read_readings

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def _columns_read(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", ",".join(scans)))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("class_balance", set()),
        ("failure_rate_by_machine", {"machine_id"}),
        ("failure_rate_drift", {"ts"}),
        ("failure_rate_extremes", {"machine_id", "machine_type", "operating_mode"}),
        ("stratified_split", {"reading_id"}),
        ("threshold_sweep", {"model_name", "probability"}),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, wearing_data, name, columns):
    plan = physical_plan(JOBS[name](spark, wearing_data))
    assert plan.count("FileScan") == 1
    assert _columns_read(plan) == columns | {"failure_within_24h"}


@pytest.mark.parametrize(
    "name",
    [
        "engineer_features",
        "stratified_split",
        "impute_missing_values",
        "one_hot_encode",
        "random_undersample",
        "balanced_class_weights",
        "maintenance_alerts",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, wearing_data, name):
    plan = physical_plan(JOBS[name](spark, wearing_data))
    assert "Exchange" not in plan and "Python" not in plan


def test_scoring_uses_single_arrow_udf_without_shuffle(spark, wearing_data):
    model = ServedModel.from_tables(spark, wearing_data)
    plan = physical_plan(model.score_readings(read_readings(spark, wearing_data)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_requests_are_preaggregated_before_single_shuffle_and_parsed_once(
    spark, tmp_path
):
    for _ in range(2 * spark.sparkContext.defaultParallelism):
        samples.append_table_file(
            tmp_path,
            "predict_requests",
            [(1, samples.START_TIME, 1, samples.payload())],
        )
    plan = physical_plan(JOBS["serving_features"](spark, str(tmp_path)))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_first" in before_shuffle
    assert after_shuffle.count("from_json") == plan.count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["ranking_metrics", "roc_points", "precision_recall_points"]
)
def test_model_scores_are_not_sorted_in_single_partition(spark, wearing_data, name):
    plan = physical_plan(JOBS[name](spark, wearing_data))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("order_bucket" in window for window in windows)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name", ["minority_neighbours", "smote_oversample", "random_oversample"]
)
def test_job_avoids_cartesian_and_nested_loop_joins(spark, awkward_data, name):
    plan = physical_plan(JOBS[name](spark, awkward_data))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    df = runtime.materialize(spark.range(10))
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.resolve_output_dir(spark, None, "job").startswith(shared_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
