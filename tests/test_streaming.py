"""Tests that streaming results are independent of batching, arrival order and failures."""

import random

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_rows, frame, run_sql
from wearcast.streaming import readings, readings_sql, requests, requests_sql, upsert
from wearcast.streaming.runner import Pace

STREAMS = [
    (readings.stream_daily_failure_rate, readings_sql, "readings"),
    (readings.stream_maintenance_alerts, readings_sql, "readings"),
    (readings.stream_sensor_dropouts, readings_sql, "readings"),
    (requests.stream_score_requests, requests_sql, "predict_requests"),
    (requests.stream_machine_risk_state, requests_sql, "predict_requests"),
]


@pytest.mark.parametrize(
    ("job", "sql", "table"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, tmp_path, job, sql, table
):
    rows = samples.edge_case_tables()[table]
    random.Random(1).shuffle(rows)
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    data_dir = samples.write_tables(input_dir, **samples.SERVED_MODEL)
    for batches in ([rows[0::3]], [rows[1::3], rows[2::3]], []):
        for batch in batches:
            samples.append_table_file(input_dir, table, batch)
        result_df = job(spark, data_dir, output_dir, pace=Pace(files_per_batch=1))
        assert_same_rows(
            result_df, run_sql(data_dir, getattr(sql, job.__name__.upper()))
        )


def _create_counter_table(spark, folder) -> upsert.UpsertTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return upsert.UpsertTable(spark, str(folder), sum_by_key, "key")


def _create_increments_df(spark, *keys):
    return spark.range(1).select(
        F.explode(F.lit(list(keys))).alias("key"), F.expr("1L AS n")
    )


def test_late_retry_does_not_widen_id_range_filter(spark):
    ids_df = spark.range(-10, 100_000).toDF("request_id")
    batch_df = ids_df.where("request_id = -3 OR request_id >= 99900")
    assert ids_df.where(requests._build_id_range_filter(batch_df)).count() == 101


def test_request_is_processed_exactly_once_after_crash_and_late_retry(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    data_dir = samples.write_tables(input_dir, **samples.SERVED_MODEL)
    # The truncated payload is synthetic test data.
    request_rows = [
        (1, samples.START_TIME, 7, samples.payload()),
        (2, samples.START_TIME, 7, '{"rpm": '),
    ]
    samples.append_table_file(input_dir, "predict_requests", request_rows)
    original_answer_batch = requests.answer_batch

    def fail_before_commit(*args, **kwargs):
        original_answer_batch(*args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(requests, "answer_batch", fail_before_commit)
        requests.stream_score_requests(spark, data_dir, output_dir)
    samples.append_table_file(
        input_dir,
        "predict_requests",
        [*request_rows, (0, samples.START_TIME, 8, samples.payload())],
    )
    requests.stream_score_requests(spark, data_dir, output_dir)

    responses = pd.read_parquet(output_dir / "responses").sort_values("request_id")
    assert responses.status.tolist() == ["scored", "scored", "rejected"]
    assert responses.scored_at.notna().all()
    assert pd.read_parquet(output_dir / "quarantine").payload.tolist() == ['{"rpm": ']


def test_exports_are_ingested_incrementally_and_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    # The malformed line is synthetic test data.
    for name, lines in {"a.csv": ["timestamp", "broken", ""], "b.csv": []}.items():
        (landing_dir / name).write_text(
            "\n".join([*lines, samples.make_csv_line(), samples.make_csv_line()])
        )
        report_df = readings.stream_ingest_exports(
            spark, "", output_dir, landing_dir=str(landing_dir)
        )
    counts = frame(
        report_df.sort("file_name").drop("first_ts", "last_ts")
    ).values.tolist()
    assert counts == [["a.csv", 5, 2, 1, 2], ["b.csv", 2, 0, 0, 2]]
    assert len(pd.read_parquet(output_dir / "readings")) == 4
    assert pd.read_parquet(output_dir / "quarantine").raw_line.tolist() == ["broken"]
