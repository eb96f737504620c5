"""Streaming jobs for incoming scoring requests. The model is loaded once, at stream startup."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.models.served import RESPONSE_COLUMNS, ServedModel, load_served_model
from wearcast.operators.fleet import latest_per_machine
from wearcast.plans.scoring import rejected_requests
from wearcast.runtime import cached, run_concurrently, resolve_output_dir
from wearcast.sources.ledger import Ledger
from wearcast.sources.outputs import read_parquet_or_empty, write_table
from wearcast.sources.requests import RECORD_FIELDS, parse_requests
from wearcast.sources.tables import stream_table
from wearcast.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from wearcast.streaming.upsert import UpsertTable

# Maximum number of ID ranges used to look up previously processed requests.
_ID_RANGES = 64

_RISK_COLUMNS = ("probability_failure", "prediction", "risk_level")
_RISK_SCHEMA = (
    "machine_id bigint, request_id bigint, sent_at timestamp_ntz, probability_failure double, "
    "prediction int, risk_level string"
)
_ANSWER_SCHEMA = (
    "request_id bigint, status string, prediction int, probability_failure double, "
    "risk_level string, recommendation string, batch bigint"
)


def _build_responses(requests_df: DataFrame, model: ServedModel) -> DataFrame:
    """Build a response per parsed request; rejected ones have only an ID, status and timestamp."""
    is_valid = F.col("is_valid")
    result_cols = [name for name in RESPONSE_COLUMNS if name != "scored_at"]
    return model.answer(requests_df).select(
        "request_id",
        F.when(is_valid, "scored").otherwise("rejected").alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in result_cols),
        "scored_at",
    )


def _build_id_range_filter(requests_df: DataFrame) -> Column:
    """Build a ``request_id`` range filter that supports Parquet predicate pushdown.

    A late retry adds a separate range instead of widening an existing one.
    """
    min_id, max_id = requests_df.selectExpr(
        "min(request_id)", "max(request_id)"
    ).first()
    if min_id is None:
        return F.lit(False)
    bucket_width = (max_id - min_id) // (_ID_RANGES - 1) + 1
    ranges_df = requests_df.groupBy(F.expr(f"request_id DIV {bucket_width}")).agg(
        F.min("request_id"), F.max("request_id")
    )
    predicates = (
        f"request_id BETWEEN {low} AND {high}" for _, low, high in ranges_df.collect()
    )
    return F.expr(" OR ".join(predicates))


def answer_batch(
    arrived: DataFrame, batch_id: int, model: ServedModel, folder: str
) -> None:
    """Write responses for requests that no earlier micro-batch has processed.

    Processed IDs are kept sorted in a ledger, so deduplication never lists or reads earlier
    responses. A batch replayed before its IDs are committed overwrites its own partitions.
    """
    spark = arrived.sparkSession
    id_ledger = Ledger(spark, f"{folder}/answered", lambda df: df.sort("request_id"))
    if batch_id < id_ledger.n_entries():
        return
    processed_df = id_ledger.read("request_id bigint").where(
        _build_id_range_filter(arrived)
    )
    with cached(
        parse_requests(arrived).join(processed_df, "request_id", "left_anti")
    ) as new_df:
        tables = {
            "responses": _build_responses(new_df, model),
            "quarantine": rejected_requests(new_df),
        }
        run_concurrently(
            spark,
            [
                partial(write_table, df, f"{folder}/{name}/batch={batch_id}")
                for name, df in tables.items()
            ],
        )
        id_ledger.append(new_df.select("request_id"), batch_id)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process each incoming scoring request exactly once, however late its retries arrive."""
    model = load_served_model(spark, data_dir, model_dir, threshold)
    folder = resolve_output_dir(spark, output_dir, "stream_score_requests")
    stream_df = stream_table(spark, data_dir, "predict_requests", pace.files_per_batch)
    run_stream(
        stream_df, partial(answer_batch, model=model, folder=folder), folder, pace
    )
    return read_parquet_or_empty(spark, f"{folder}/responses", _ANSWER_SCHEMA).drop(
        "batch"
    )


def stream_machine_risk_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each machine's current risk, based on its latest valid request by ``sent_at``."""
    model = load_served_model(spark, data_dir, model_dir, threshold)
    get_latest = partial(latest_per_machine, order=["sent_at", "request_id"])
    folder = resolve_output_dir(spark, output_dir, "stream_machine_risk_state")
    table = UpsertTable(spark, folder, partial(get_latest, columns=_RISK_COLUMNS))

    def upsert_batch(arrived: DataFrame, batch_id: int) -> None:
        valid_df = parse_requests(arrived, keep_retries=True).where("is_valid")
        table.upsert(
            model.answer(get_latest(valid_df, columns=RECORD_FIELDS)), batch_id
        )

    stream_df = stream_table(spark, data_dir, "predict_requests", pace.files_per_batch)
    run_stream(stream_df.where(F.isnotnull("machine_id")), upsert_batch, folder, pace)
    return table.read(_RISK_SCHEMA)
