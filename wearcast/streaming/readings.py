"""Streaming jobs for incoming sensor readings and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import LABEL, SENSORS
from wearcast.functions.common import day_of, percent
from wearcast.operators.alerts import FIXED_RULES, raise_alerts
from wearcast.operators.audit import MISSING_LIMIT_PCT
from wearcast.operators.rates import with_failure_pct
from wearcast.plans.ingestion import landing_folder, load_report, store_load
from wearcast.runtime import resolve_output_dir
from wearcast.sources.tables import normalize_readings, stream_table
from wearcast.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from wearcast.streaming.upsert import UpsertTable


def _stream_readings(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return normalize_readings(
        stream_table(spark, data_dir, "readings", pace.files_per_batch)
    )


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest incoming CSV exports and return per-file counts of loaded, skipped and rejected lines.

    Each micro-batch is written as one load in the ``plans.ingestion`` layout. Batch jobs and this
    stream can alternate on the same directory; neither reloads a file the other has ingested.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_ingest_exports")
    landing = landing_folder(spark, data_dir, folder, landing_dir)
    stream_df = landing.arriving_lines(pace.files_per_batch)
    run_stream(
        stream_df,
        lambda batch_df, _: store_load(batch_df, landing, folder),
        folder,
        pace,
    )
    return load_report(spark, folder)


def stream_daily_failure_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the failure rate per day and machine type; late rows update their event date."""

    def aggregate_failure_rate(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("day", "machine_type").agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_failing").alias("n_failing"),
        )
        return with_failure_pct(counts_df)

    updates_df = (
        _stream_readings(spark, data_dir, pace)
        .where(F.isnotnull("machine_type"))
        .select(
            day_of("ts").alias("day"),
            "machine_type",
            F.lit(1).alias("n_readings"),
            F.col(LABEL).alias("n_failing"),
        )
    )
    folder = resolve_output_dir(spark, output_dir, "stream_daily_failure_rate")
    return UpsertTable(spark, folder, aggregate_failure_rate).follow(updates_df, pace)


def stream_maintenance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert per machine, fixed-threshold rule and day.

    Aggregating by day prevents a persistent fault from causing an alert storm.
    """
    low_is_bad = F.col("rule_name").isin(
        [rule.name for rule in FIXED_RULES if rule.low_is_bad]
    )
    worst_value = F.when(low_is_bad, F.min("worst_value")).otherwise(
        F.max("worst_value")
    )

    def aggregate_alerts(df: DataFrame) -> DataFrame:
        return df.groupBy("machine_id", "rule_name", "day").agg(
            F.sum("n_readings").alias("n_readings"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            worst_value.alias("worst_value"),
        )

    updates_df = raise_alerts(
        _stream_readings(spark, data_dir, pace), FIXED_RULES
    ).select(
        "machine_id",
        "rule_name",
        day_of("ts").alias("day"),
        F.lit(1).alias("n_readings"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.col("observed").alias("worst_value"),
    )
    folder = resolve_output_dir(spark, output_dir, "stream_maintenance_alerts")
    return UpsertTable(spark, folder, aggregate_alerts, "day").follow(updates_df, pace)


def stream_sensor_dropouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain missing-value counts and the last-seen timestamp per machine and sensor."""

    def aggregate_dropouts(df: DataFrame) -> DataFrame:
        n_readings = F.sum("n_readings")
        n_missing = F.sum("n_missing")
        return df.groupBy("machine_id", "sensor").agg(
            n_readings.alias("n_readings"),
            n_missing.alias("n_missing"),
            percent(n_missing, n_readings).alias("missing_pct"),
            (n_missing * 100 > n_readings * MISSING_LIMIT_PCT).alias("above_limit"),
            F.max("last_seen").alias("last_seen"),
        )

    updates_df = (
        _stream_readings(spark, data_dir, pace)
        .unpivot(["machine_id", "ts"], list(SENSORS), "sensor", "value")
        .selectExpr(
            "machine_id",
            "sensor",
            "1 AS n_readings",
            "int(value IS NULL) AS n_missing",
            "if(value IS NULL, NULL, ts) AS last_seen",
        )
    )
    folder = resolve_output_dir(spark, output_dir, "stream_sensor_dropouts")
    return UpsertTable(spark, folder, aggregate_dropouts).follow(updates_df, pace)
