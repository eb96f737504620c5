"""Tests for request validation and scoring. All payloads are synthetic."""

import pandas as pd
import pytest

from tests import samples
from tests.support import frame
from wearcast.functions.decisions import decision_columns
from wearcast.plans import scoring
from wearcast.sources.outputs import MissingArtifactError

VALID_IDS = [
    request_id
    for request_id, (_, errors) in enumerate(samples.PAYLOAD_CASES)
    if not errors
]


def test_validation_reports_errors_and_quarantines_invalid_payloads(
    spark, awkward_data, tmp_path
):
    rows = (
        scoring.validate_requests(spark, awkward_data, tmp_path)
        .sort("request_id")
        .collect()
    )
    assert [row.errors for row in rows] == [
        errors for _, errors in samples.PAYLOAD_CASES
    ]
    assert sorted(pd.read_parquet(tmp_path / "valid_requests").request_id) == VALID_IDS
    quarantine = pd.read_parquet(tmp_path / "quarantine").sort_values("request_id")
    quarantined_cases = [
        (row.payload, list(row.errors)) for row in quarantine.itertuples()
    ]
    assert quarantined_cases == [case for case in samples.PAYLOAD_CASES if case[1]]


def test_batch_summary_reports_status_and_counts(spark, awkward_data):
    rows = scoring.batch_request_summary(spark, awkward_data).sort("batch_id").collect()
    outcomes = [(row.status, row.total, row.n_invalid) for row in rows]
    assert outcomes == [case[1:] for case in samples.BATCH_CASES]


@pytest.mark.parametrize(
    ("threshold", "probability", "expected"),
    [
        (0.05, 0.04999, (0, "low", "no_action")),
        (0.05, 0.05, (1, "low", "intervene")),
        (0.05, 0.74999, (1, "high", "intervene")),
        (0.05, 0.75, (1, "critical", "stop")),
        (0.6, 0.19999, (0, "low", "no_action")),
        (0.6, 0.2, (0, "moderate", "inspect_72h")),
        (0.6, 0.5, (0, "high", "stop")),
    ],
)
def test_decisions_use_the_unrounded_probability(
    spark, threshold, probability, expected
):
    scored_df = spark.sql(f"SELECT {probability}D AS probability")
    row = scored_df.withColumns(decision_columns(threshold)).first()
    assert (row.prediction, row.risk_level, row.recommendation) == expected
    assert row.probability_failure == round(probability, 4)


def test_saved_responses_are_complete_and_respect_threshold(
    spark, awkward_data, tmp_path
):
    scoring.score_single_requests(spark, awkward_data, tmp_path, threshold=0.3)
    responses = pd.read_parquet(tmp_path / "responses")
    assert sorted(responses.request_id) == VALID_IDS
    assert set(responses.threshold_used) == {0.3} and responses.scored_at.notna().all()
    assert (responses.prediction == (responses.probability_failure >= 0.3)).all()
    assert responses.groupby("prediction").verdict.nunique().tolist() == [1, 1]
    factors = responses.set_index("request_id").top_risk_factors[0]
    assert len(factors) == 5
    assert list(factors[0].values()) == [1, "rul_hours", 0.4124, 1.5]
    n_invalid = len(samples.PAYLOAD_CASES) - len(VALID_IDS)
    assert len(pd.read_parquet(tmp_path / "quarantine")) == n_invalid


def test_batches_are_scored_in_item_order_or_rejected_entirely(
    spark, awkward_data, tmp_path
):
    rows = frame(scoring.score_batch_requests(spark, awkward_data, tmp_path))
    responses = pd.read_parquet(tmp_path / "responses").sort_values("batch_id")
    assert responses.total.tolist() == [3, 1500, 0, 1]
    for response in responses.itertuples():
        items = rows[rows.batch_id == response.batch_id].sort_values("item_no")
        assert [entry["item_no"] for entry in response.predictions] == list(
            range(response.total)
        )
        assert [entry["prediction"] for entry in response.predictions] == list(
            items.prediction
        )
        assert (
            response.at_risk == response.total - response.safe == items.prediction.sum()
        )
    quarantine = pd.read_parquet(tmp_path / "quarantine").set_index("batch_id")
    assert set(quarantine.index) == set(range(4, len(samples.BATCH_CASES)))
    assert quarantine.item_no[4] == 1
    assert list(quarantine.errors[4]) == [
        "machine_type:unknown_value",
        "rpm:out_of_range",
    ]


def test_large_batch_produces_single_response(spark, tmp_path):
    requests = [(1, samples.START_TIME, samples.batch(*[samples.payload()] * 10_001))]
    data_dir = samples.write_tables(
        tmp_path, batch_requests=requests, **samples.SERVED_MODEL
    )
    scoring.score_batch_requests(spark, data_dir, tmp_path / "out")
    (response,) = pd.read_parquet(tmp_path / "out" / "responses").itertuples()
    assert response.total == response.at_risk + response.safe == 10_001
    assert [entry["item_no"] for entry in response.predictions] == list(range(10_001))


def test_flattening_quarantines_only_malformed_batches(spark, awkward_data, tmp_path):
    scoring.flatten_batch_requests(spark, awkward_data, tmp_path)
    quarantine = pd.read_parquet(tmp_path / "quarantine").sort_values("batch_id")
    malformed = [
        payload for payload, status, *_ in samples.BATCH_CASES if status == "malformed"
    ]
    assert quarantine.payload.tolist() == malformed


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({}, "served_features not found"),
        (
            {"served_features": samples.SERVED_MODEL["served_features"]},
            "served_trees not found",
        ),
        (samples.SERVED_MODEL | {"served_trees": []}, "no trees"),
        (
            samples.SERVED_MODEL
            | {"served_trees": [(1, samples.make_stump("torque", 0, 0, 1))]},
            "not among its inputs",
        ),
    ],
)
def test_scoring_raises_on_missing_or_invalid_model(spark, tmp_path, tables, message):
    data_dir = samples.write_tables(tmp_path, predict_requests=[], **tables)
    with pytest.raises(MissingArtifactError, match=message):
        scoring.score_single_requests(spark, data_dir)
