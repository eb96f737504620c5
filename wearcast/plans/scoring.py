"""Jobs that validate and score prediction requests in bulk.

Scoring jobs use the released forest in the data directory by default. Pass ``model_dir`` to use a
model saved by ``release_forest`` or ``train_and_select_model`` instead, and ``threshold`` to
override the model's decision threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import ALL_FEATURES
from wearcast.functions.decisions import prediction
from wearcast.models.served import RESPONSE_COLUMNS, ServedInputs, load_served_model
from wearcast.operators import batches
from wearcast.operators.preprocess import with_features
from wearcast.runtime import materialize, resolve_output_dir
from wearcast.sources.outputs import write_table, write_tables
from wearcast.sources.requests import (
    RECORD_FIELDS,
    parse_batch_requests,
    parse_requests,
)
from wearcast.sources.tables import read_table


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, data_dir, "predict_requests"))


def _load_batch_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_batch_requests(read_table(spark, data_dir, "batch_requests"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with the payloads and errors that callers need to fix them."""
    invalid = requests.where("NOT is_valid")
    return invalid.select("request_id", "sent_at", "machine_id", "payload", "errors")


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid requests as typed rows, quarantine the rest and return each request's errors."""
    requests = materialize(_load_requests(spark, data_dir))
    valid = requests.where("is_valid").select(
        "request_id", "sent_at", "machine_id", *RECORD_FIELDS
    )
    write_tables(
        resolve_output_dir(spark, output_dir, "validate_requests"),
        {"valid_requests": valid, "quarantine": rejected_requests(requests)},
    )
    return requests.select("request_id", "is_valid", "errors")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 unscaled features of each valid request using the serving logic."""
    requests = _load_requests(spark, data_dir).where("is_valid")
    return with_features(requests, missing_rpm_is_one=True).select(
        "request_id", *ALL_FEATURES
    )


def top_risk_factors(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each valid request's standardised values for the five most important features."""
    if model_dir:
        inputs = load_served_model(spark, data_dir, model_dir).inputs
    else:
        inputs = ServedInputs.from_table(spark, data_dir)
    features = inputs.of_requests(_load_requests(spark, data_dir).where("is_valid"))
    return features.select("request_id", F.inline(inputs.risk_factors()))


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score each valid request once and return its failure risk and recommendation.

    Full responses are written to ``responses`` and invalid requests to ``quarantine``.
    """
    model = load_served_model(spark, data_dir, model_dir, threshold)
    requests = materialize(_load_requests(spark, data_dir))
    responses = model.answer(requests.where("is_valid")).select(
        "request_id", *RESPONSE_COLUMNS
    )
    output_tables = write_tables(
        resolve_output_dir(spark, output_dir, "score_single_requests"),
        {"responses": responses, "quarantine": rejected_requests(requests)},
    )
    return output_tables["responses"].drop("verdict", "top_risk_factors", "scored_at")


def train_serve_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score requests missing rpm with training and serving logic, and flag differing predictions.

    Training imputes the missing vibration ratio with its median. Serving divides by 1, which
    makes the ratio about a thousand times too large.
    """
    model = load_served_model(spark, data_dir, model_dir, threshold)
    requests = _load_requests(spark, data_dir).where("is_valid AND rpm IS NULL")
    train_col = "training_probability"
    serve_col = "serving_probability"
    train_scores = model.score_readings(requests).withColumnRenamed(
        "probability", train_col
    )
    scores = model.answer(train_scores).withColumnRenamed("probability", serve_col)
    is_mismatch = prediction(model.threshold, train_col) != prediction(
        model.threshold, serve_col
    )
    return scores.select(
        "request_id", train_col, serve_col, is_mismatch.alias("prediction_flips")
    )


def flatten_batch_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one typed row per batch item, valid or not, and quarantine malformed batches."""
    job_dir = resolve_output_dir(spark, output_dir, "flatten_batch_requests")
    items = materialize(_load_batch_items(spark, data_dir))
    malformed = items.where("item_no IS NULL AND NOT is_valid")
    write_table(
        malformed.select("batch_id", "payload", "errors"), f"{job_dir}/quarantine"
    )
    parsed_items = items.where("item_no IS NOT NULL")
    return parsed_items.select("batch_id", "item_no", *RECORD_FIELDS, "is_valid")


def batch_request_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return each batch's status (malformed, invalid or scored) and at-risk and safe counts."""
    model = load_served_model(spark, data_dir, model_dir, threshold)
    return batches.outcomes(model.answer(_load_batch_items(spark, data_dir)))


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score the batches whose items are all valid, with no limit on batch size.

    ``responses`` gets one row per accepted batch, with its totals and its predictions in order.
    ``quarantine`` gets one row per invalid item or malformed payload.
    """
    model = load_served_model(spark, data_dir, model_dir, threshold)
    items = materialize(
        model.answer(_load_batch_items(spark, data_dir)).select(
            "batch_id", "item_no", "is_valid", "errors", "payload", *RESPONSE_COLUMNS
        )
    )
    invalid_items = items.where("NOT is_valid").select(
        "batch_id", "item_no", "errors", "payload"
    )
    output_tables = write_tables(
        resolve_output_dir(spark, output_dir, "score_batch_requests"),
        {
            "responses": batches.responses(items, RESPONSE_COLUMNS),
            "quarantine": invalid_items,
        },
    )
    predictions = output_tables["responses"].select("batch_id", F.inline("predictions"))
    return predictions.select(
        "batch_id",
        "item_no",
        "prediction",
        "probability_failure",
        "risk_level",
        "recommendation",
    )
