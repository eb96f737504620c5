"""Monitoring jobs for the fleet and the served model.

``model_dir`` and ``threshold`` configure the served model as they do in ``plans.scoring``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    MACHINE_TYPES,
    NUMERIC_FEATURES,
    OPERATING_MODES,
    READING_ID,
    SENSORS,
    TARGET,
)
from wearcast.functions.common import format_year_month, month_of
from wearcast.functions.decisions import RECALL_TARGET
from wearcast.models.served import load_served_model
from wearcast.operators import alerts, drift, episodes, fleet, importance
from wearcast.operators.comparison import TEST_METRICS
from wearcast.operators.evaluation import confusion_counts, model_metrics, with_rates
from wearcast.operators.ordering import with_rank
from wearcast.operators.preprocess import with_features
from wearcast.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_local_dataframe,
    ensure_min_parallelism,
)
from wearcast.sources.outputs import read_parquet_like, write_json, write_table
from wearcast.sources.requests import SENSOR_RANGES, parse_requests
from wearcast.sources.tables import read_holdout, read_readings, read_table


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_holdout(spark, data_dir))


def _latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_readings(spark, data_dir)
    return fleet.latest_per_machine(
        readings, ["ts", READING_ID], SENSORS + CATEGORICAL_FEATURES
    )


def maintenance_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for low remaining life, abnormal vibration, overheating and overdue service.

    The number of alerts per machine and rule is written to ``alert_counts``.
    """
    folder = resolve_output_dir(spark, output_dir, "maintenance_alerts")
    readings = read_readings(spark, data_dir)
    triggered_alerts = alerts.raise_alerts(
        readings, [*alerts.FIXED_RULES, *alerts.learned_rules(readings)]
    )
    counts = triggered_alerts.groupBy("machine_id", "rule_name").agg(
        F.count("*").alias("n_alerts")
    )
    write_table(counts, f"{folder}/alert_counts")
    return triggered_alerts


def score_reading_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score the history into a table partitioned by month, and return that table.

    A rerun overwrites the whole table. If ``month`` (yyyy-MM) is given, only that month is read
    and only its partition is overwritten, even if it no longer has any readings.
    """
    folder = resolve_output_dir(spark, output_dir, "score_reading_history")
    readings = read_readings(spark, data_dir)
    if month:
        start = f"TIMESTAMP_NTZ '{date.fromisoformat(f'{month}-01')}'"
        readings = readings.where(f"ts >= {start} AND ts < {start} + INTERVAL 1 MONTH")
    model = load_served_model(spark, data_dir, model_dir, threshold)
    scores = model.score_readings(ensure_min_parallelism(readings)).select(
        *(READING_ID, "machine_id", "ts", "probability", "prediction", "risk_level"),
        format_year_month(month_of("ts")).alias("month"),
    )
    if month:
        write_table(scores.drop("month"), f"{folder}/scores/month={month}")
    else:
        write_table(scores, f"{folder}/scores", "month")
    return read_parquet_like(scores, f"{folder}/scores").drop("month")


def fleet_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Rank machines for preventive maintenance by their latest reading's failure probability."""
    model = load_served_model(spark, data_dir, model_dir, threshold)
    risk_scores = model.score_readings(_latest_readings(spark, data_dir)).select(
        *("machine_id", READING_ID, "ts", "probability_failure"),
        F.expr("prediction = 1 AS at_risk"),
        "risk_level",
    )
    return with_rank(
        risk_scores, "priority", F.desc("probability_failure"), "machine_id"
    )


def what_if_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
    conditions: fleet.CustomScenario = fleet.AS_MEASURED,
) -> DataFrame:
    """Score each machine as last measured and under healthy, warning and critical scenarios.

    A scenario overrides vibration, motor temperature, hours since maintenance and remaining life,
    leaving the rest of the latest reading unchanged. The results show how much maintenance would
    reduce risk, and on which machines the model would miss a critical state. Any caller-supplied
    ``conditions`` are also scored, as the ``custom`` scenario.
    """
    model = load_served_model(spark, data_dir, model_dir, threshold)
    latest_readings = _latest_readings(spark, data_dir)
    scenarios = conditions.with_standard_scenarios()
    scored = model.score_readings(fleet.apply_scenarios(latest_readings, scenarios))
    output_columns = (
        "probability_failure",
        "prediction",
        "risk_level",
        "recommendation",
    )
    return scored.select("machine_id", "scenario", *output_columns)


def monthly_model_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Compute confusion counts and rates per holdout month, flagging recall below the target."""
    model = load_served_model(spark, data_dir, model_dir, threshold)
    scores = model.score_readings(_load_holdout(spark, data_dir))
    scores_with_month = scores.withColumn("month", month_of("ts"))
    return with_rates(
        confusion_counts(scores_with_month, ["month"], model.threshold)
    ).select(
        format_year_month("month").alias("month"),
        *("tp", "fp", "fn", "tn", "precision", "recall"),
        (F.expr("tp + fn > 0") & (F.col("recall") < RECALL_TARGET)).alias(
            "below_target"
        ),
    )


def failure_episode_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return each machine's failure episodes with detection status, lead time and cost.

    A single failure labels many consecutive readings as failing. Evaluating per episode avoids
    crediting the model for repeated alarms on the same failure.
    """
    model = load_served_model(spark, data_dir, model_dir, threshold)
    readings = read_readings(spark, data_dir)
    failing_scores = model.score_readings(
        ensure_min_parallelism(readings.where(F.col(LABEL) == 1))
    )
    scores_with_alarm = failing_scores.withColumn("is_alarm", F.col("prediction") == 1)
    return episodes.failure_episodes(
        scores_with_alarm, readings.where(F.col(LABEL) == 0)
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift (0 to 1) between each month's valid requests and the history.

    Drift that grows from month to month indicates that serving inputs are diverging from the
    training distribution and the model should be retrained.
    """
    requests = parse_requests(read_table(spark, data_dir, "predict_requests")).where(
        "is_valid"
    )
    request_features = with_features(requests).withColumn(
        "month", format_year_month(month_of("sent_at"))
    )
    return drift.input_drift(
        with_features(read_readings(spark, data_dir)), request_features
    )


def model_card(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return one row with the served model's size, top features, threshold and holdout metrics.

    The same fields are written to ``model_card.json``, along with the request validation rules and
    any training metadata recorded in the model's release.
    """
    model = load_served_model(spark, data_dir, model_dir, threshold)
    scored = model.score_readings(_load_holdout(spark, data_dir))
    scores = materialize(scored.select(LABEL, "probability"))
    overall_metrics, serving_metrics = run_concurrently(
        spark,
        [
            lambda: model_metrics(scores, []).first(),
            lambda: with_rates(confusion_counts(scores, [], model.threshold)).first(),
        ],
    )
    feature_names = model.inputs.preprocessor.feature_names
    model_size = {"n_trees": model.classifier.n_trees, "n_features": len(feature_names)}
    counts = {
        "n_test": overall_metrics.n_scored,
        "n_failing": overall_metrics.n_failing,
    }
    quality_metrics = {
        **{metric: overall_metrics[metric] for metric in TEST_METRICS},
        "threshold": model.threshold,
        "service_precision": serving_metrics.precision,
        "service_recall": serving_metrics.recall,
    }
    card = {
        **model_size,
        "top_features": model.inputs.top_features,
        **counts,
        **quality_metrics,
    }
    metadata = {
        "model_name": model.classifier.name,
        "target": TARGET,
        "training": model.classifier.training_facts,
        "feature_names": feature_names,
        "feature_importance": model.inputs.importance,
        "numeric_features": NUMERIC_FEATURES,
        "categorical_features": CATEGORICAL_FEATURES,
        "sensor_rules": {name: rule._asdict() for name, rule in SENSOR_RANGES.items()},
        "valid_machine_types": MACHINE_TYPES,
        "valid_operating_modes": OPERATING_MODES,
    }
    folder = resolve_output_dir(spark, output_dir, "model_card")
    write_json(spark, f"{folder}/model_card.json", {**card, **metadata})
    dtypes = {
        "top_features": "array<string>",
        **dict.fromkeys(quality_metrics, "double"),
    }
    schema = ", ".join(f"{name} {dtypes.get(name, 'bigint')}" for name in card)
    return create_local_dataframe(spark, [list(card.values())], schema)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the served model's features by the drop in holdout F1 when each one is permuted."""
    folder = resolve_output_dir(spark, output_dir, "permutation_importance")
    model = load_served_model(spark, data_dir, model_dir)
    ranked_features = importance.permutation_importance(
        model.inputs.of_readings(_load_holdout(spark, data_dir)),
        model.classifier.model,
        model.inputs.preprocessor.feature_names,
    )
    return write_table(ranked_features, f"{folder}/permutation_importance")
