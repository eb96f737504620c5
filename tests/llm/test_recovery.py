"""Test that results are unchanged after losing executor shuffle output and cached blocks."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.support import assert_same_rows
from wearcast.llm import queries

JOBS = [
    queries.exact_dedup,
    queries.quality_scores,
    queries.substring_dedup,
    queries.language_id,
    queries.simhash_dedup,
    queries.source_mix,
    queries.decontamination,
    queries.sharding,
    queries.line_dedup,
    corpus_pipeline.run,
]


def _simulate_executor_loss(spark) -> None:
    """Discard shuffle output and cached blocks as if the local session's only executor failed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_executor_loss_forces_shuffle_recomputation(spark):
    n_rows = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def track_row_count(ids):
        n_rows.add(len(ids))
        return ids

    shuffled_df = spark.range(10).select(track_row_count("id")).repartition(2)
    assert_same_rows(shuffled_df, shuffled_df)
    assert n_rows.value == 10
    _simulate_executor_loss(spark)
    shuffled_df.toArrow()
    assert n_rows.value == 20


@pytest.mark.parametrize("job", JOBS)
def test_recovers_from_executor_loss_after_each_checkpoint_and_job_completion(
    spark, data_root, monkeypatch, job
):
    data_dir = str(data_root / "sf0.001")
    baseline_df = job(spark, data_dir)
    expected = baseline_df.toArrow()
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        _simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    result = job(spark, data_dir)
    for _ in range(2):
        _simulate_executor_loss(spark)
        assert_same_rows(result, expected)
