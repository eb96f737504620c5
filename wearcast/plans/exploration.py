"""Exploratory data analysis jobs run on the readings history before model training."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    READING_ID,
    SENSORS,
    SOURCE_SENSOR,
    TARGET,
)
from wearcast.operators import (
    audit,
    correlation,
    histograms,
    leakage,
    outliers,
    rates,
    separation,
)
from wearcast.operators.correlation import all_pairs, pair_moments, label_pairs
from wearcast.operators.preprocess import with_features
from wearcast.operators.quantiles import SummarisedSeries, summarise, summarise_together
from wearcast.operators.separation import KEY_PAIRS
from wearcast.operators.series import Series, by_sensor, by_sensor_and_class
from wearcast.operators.tally import daily_counts
from wearcast.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    ensure_min_parallelism,
)
from wearcast.sources.outputs import write_table, write_tables
from wearcast.sources.tables import read_readings

COUNTED_CATEGORIES = (*CATEGORICAL_FEATURES, "failure_type")
LEAKAGE_SUSPECTS = (
    "machine_id",
    *CATEGORICAL_FEATURES,
    "failure_type",
    "estimated_repair_cost",
)
DASHBOARD_SENSORS = (
    "temperature_motor",
    "vibration_rms",
    "rul_hours",
    "hours_since_maintenance",
)
SCALING_EXAMPLES = ("vibration_rms", "temperature_motor")

DENSITY_BINS = 50
DASHBOARD_BINS = 30
SCALING_BINS = 40


def _with_target_name(readings: DataFrame) -> DataFrame:
    return readings.withColumnRenamed(LABEL, TARGET)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the history: size, date range, machines and machine types."""
    readings = read_readings(spark, data_dir)
    return audit.profile_readings(readings, readings.columns)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with nulls by descending null count, flagging those over 5% missing."""
    readings = _with_target_name(read_readings(spark, data_dir))
    return audit.missing_values(readings, dict(readings.dtypes))


def describe_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact count, mean, stddev, quartiles and coefficient of variation."""
    return audit.describe(summarise(by_sensor(read_readings(spark, data_dir))))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine type, operating mode and failure type; misspellings count separately."""
    return audit.value_counts(read_readings(spark, data_dir), COUNTED_CATEGORIES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the baseline accuracy of always predicting healthy."""
    return audit.class_balance(read_readings(spark, data_dir))


def earliest_readings(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Preview the ``n`` earliest readings, breaking ties by lowest reading ID."""
    return (
        _with_target_name(read_readings(spark, data_dir))
        .orderBy("ts", READING_ID)
        .limit(n)
    )


def leakage_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate failure type against the label to expose target leakage."""
    return leakage.crosstab(read_readings(spark, data_dir), "failure_type")


def leakage_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether failure type and repair cost are consistent with the label in every row."""
    return leakage.rule_checks(read_readings(spark, data_dir))


def leakage_purity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per non-sensor column, the share of rows where it alone determines the label."""
    return leakage.purity_scan(read_readings(spark, data_dir), LEAKAGE_SUSPECTS)


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machine types by ascending failure rate."""
    return rates.ranked_rates(read_readings(spark, data_dir), "machine_type")


def failure_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operating mode's failure rate and risk share, unweighted by reading count."""
    return rates.risk_shares(read_readings(spark, data_dir), "operating_mode")


def failure_rate_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and failure rate per machine."""
    return rates.failure_rates(read_readings(spark, data_dir), "machine_id")


def failure_rate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the riskiest and safest type, mode, machine and type-mode pair, with the rate spread."""
    return rates.rate_extremes(read_readings(spark, data_dir))


def failure_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot failure rates into a row per machine type and a column per known operating mode."""
    return rates.rate_grid(read_readings(spark, data_dir))


def monthly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per month and the mean of the monthly rates."""
    return rates.monthly_rates(read_readings(spark, data_dir))


def failure_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure failure rate drift between the first and last three periods, by month and by day."""
    return rates.rate_drift(read_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the sensors and the label, flagging collinear sensor pairs."""
    moments = pair_moments(read_readings(spark, data_dir), all_pairs(SENSORS))
    return correlation.correlation_matrix(moments, SENSORS, TARGET)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw and engineered features by absolute correlation with the label."""
    features = with_features(read_readings(spark, data_dir))
    return correlation.label_correlations(
        pair_moments(features, label_pairs(NUMERIC_FEATURES))
    )


def engineered_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engineered feature's label correlation with that of its source sensor."""
    features = with_features(read_readings(spark, data_dir))
    return correlation.correlation_gain(features, SOURCE_SENSOR)


def sensor_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by the effect size (Cohen's d) between healthy and failing readings."""
    moments = pair_moments(read_readings(spark, data_dir), label_pairs(SENSORS))
    return separation.effect_sizes(moments)


def class_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms per sensor and class, comparable despite class imbalance."""
    return histograms.histogram(
        by_sensor_and_class(read_readings(spark, data_dir)), DENSITY_BINS
    )


def key_sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-class count histograms for the four dashboard sensors."""
    class_series = by_sensor_and_class(
        read_readings(spark, data_dir), DASHBOARD_SENSORS
    )
    return histograms.histogram(class_series, DASHBOARD_BINS).drop("density")


def scaling_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vibration and motor temperature histograms before and after imputation and scaling."""
    readings = read_readings(spark, data_dir)
    return histograms.scaling_histograms(readings, SCALING_EXAMPLES, SCALING_BINS)


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notched box plot statistics per sensor and class.

    Non-overlapping notches indicate that the medians differ.
    """
    return separation.box_stats(
        summarise(by_sensor_and_class(read_readings(spark, data_dir)))
    )


def class_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by the relative difference between their failing and healthy medians."""
    return separation.median_gaps(
        summarise(by_sensor_and_class(read_readings(spark, data_dir)))
    )


def pair_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the healthy and failing centroids for the three key sensor pairs."""
    return separation.centroids(pair_moments(read_readings(spark, data_dir), KEY_PAIRS))


def pair_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 3,000 readings for each key sensor pair's scatter plot."""
    readings = read_readings(spark, data_dir)
    return separation.scatter_sample(readings, pair_moments(readings, KEY_PAIRS))


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's IQR outliers, with keep-or-check advice based on their failure rate."""
    readings = read_readings(spark, data_dir)
    sensors = summarise(by_sensor(readings))
    return outliers.outlier_report(
        sensors, outliers.outlier_inlier_stats(sensors), readings.count()
    )


def outlier_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate inlier and outlier histograms for each sensor."""
    sensors = summarise(by_sensor(read_readings(spark, data_dir)))
    return outliers.outlier_histograms(sensors, outliers.outlier_inlier_stats(sensors))


def sensor_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles (0.1% rank error), IQR fences and outlier counts for large datasets."""
    return outliers.estimated_fences(by_sensor(read_readings(spark, data_dir)))


def _write_count_reports(readings: DataFrame, folder: str) -> dict[str, DataFrame]:
    counts = materialize(
        daily_counts(readings, ["machine_id", *COUNTED_CATEGORIES, LABEL])
    )
    dtypes = dict(_with_target_name(readings).dtypes)
    reports = {
        "dataset_profile": audit.profile_readings(counts, readings.columns),
        "class_balance": audit.class_balance(counts),
        "missing_value_audit": audit.missing_values(_with_target_name(counts), dtypes),
        "sensor_gaps": audit.missing_counts(counts, SENSORS),
        "category_value_counts": audit.value_counts(counts, COUNTED_CATEGORIES),
        "failure_rate_by_type": rates.ranked_rates(counts, "machine_type"),
        "failure_rate_by_mode": rates.risk_shares(counts, "operating_mode"),
        "failure_rate_by_machine": rates.failure_rates(counts, "machine_id"),
        "failure_rate_extremes": rates.rate_extremes(counts),
        "failure_rate_pivot": rates.rate_grid(counts),
        "monthly_failure_rate": rates.monthly_rates(counts),
        "failure_rate_drift": rates.rate_drift(counts),
    }
    return write_tables(folder, reports)


def _write_correlation_reports(
    readings: DataFrame, folder: str
) -> dict[str, DataFrame]:
    pairs = list(dict.fromkeys([*all_pairs(SENSORS), *KEY_PAIRS]))
    moments = materialize(pair_moments(ensure_min_parallelism(readings), pairs))
    reports = {
        "pair_scatter_sample": separation.scatter_sample(readings, moments),
        "correlation_matrix": correlation.correlation_matrix(moments, SENSORS, TARGET),
        "sensor_correlation": correlation.label_correlations(moments),
        "sensor_separability": separation.effect_sizes(moments),
        "pair_centroids": separation.centroids(moments),
    }
    return write_tables(folder, reports)


def _write_class_reports(
    classes: SummarisedSeries, folder: str
) -> dict[str, DataFrame]:
    densities = histograms.histogram(classes.series, DENSITY_BINS, classes.ranges())
    reports = {
        "class_density_histograms": densities,
        "class_box_stats": separation.box_stats(classes),
        "class_medians": separation.class_medians(classes),
        "class_median_gap": separation.median_gaps(classes),
    }
    return write_tables(folder, reports)


def _write_sensor_reports(
    sensors: SummarisedSeries, n_rows: int, folder: str
) -> dict[str, DataFrame]:
    outlier_stats = materialize(outliers.outlier_inlier_stats(sensors))
    reports = {
        "outlier_histograms": outliers.outlier_histograms(sensors, outlier_stats),
        "describe_sensors": audit.describe(sensors),
        "iqr_outlier_report": outliers.outlier_report(sensors, outlier_stats, n_rows),
    }
    return write_tables(folder, reports)


def _write_distribution_reports(
    readings: DataFrame, folder: str
) -> ChainMap[str, DataFrame]:
    # A constant, non-null series provides the row count without an extra scan.
    constant_series = Series(readings, {"name": "string"}, {("row",): F.lit(0.0)})
    sensors, classes, constant_summary = summarise_together(
        by_sensor(readings), by_sensor_and_class(readings), constant_series
    )
    n_rows = sum(row.n for row in constant_summary.table.collect())
    write_tasks = [
        partial(_write_sensor_reports, sensors, n_rows, folder),
        partial(_write_class_reports, classes, folder),
    ]
    return ChainMap(*run_concurrently(readings.sparkSession, write_tasks))


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every exploration table to ``output_dir`` and return the per-sensor summary.

    Counts, moments and quartiles are each computed once and reused across tables. The summary is
    built from the written tables, so it is always consistent with them. A rerun overwrites every
    table.
    """
    folder = resolve_output_dir(spark, output_dir, "exploration_report")
    readings = read_readings(spark, data_dir)
    writers = (
        _write_distribution_reports,
        _write_correlation_reports,
        _write_count_reports,
    )
    tables = ChainMap(
        *run_concurrently(
            spark, [partial(writer, readings, folder) for writer in writers]
        )
    )
    summary = (
        tables["describe_sensors"]
        .join(
            tables["sensor_gaps"].withColumnRenamed("column_name", "sensor"), "sensor"
        )
        .join(
            tables["sensor_correlation"].withColumnRenamed("feature", "sensor"),
            "sensor",
        )
        .join(tables["class_medians"], "sensor", "left")
        .join(tables["iqr_outlier_report"], "sensor", "left")
        .select(
            *(
                "sensor",
                "missing_pct",
                "mean",
                "std",
                "median_healthy",
                "median_failing",
            ),
            F.col("r").alias("target_r"),
            "strength",
            "signal_rank",
            F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
            F.coalesce("notable", F.lit(False)).alias("notable_outliers"),
        )
    )
    return write_table(summary, f"{folder}/sensor_summary")


def dashboard_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard overview: fleet metrics, rates by type and mode, and histograms.

    ``overview`` is partitioned by section, so each panel reads only its own rows.
    """
    folder = resolve_output_dir(spark, output_dir, "dashboard_overview")
    fleet_metrics = rates.fleet_overview(read_readings(spark, data_dir))
    overview, _ = run_concurrently(
        spark,
        [
            lambda: write_table(fleet_metrics, f"{folder}/overview", "section"),
            lambda: write_table(
                key_sensor_histograms(spark, data_dir), f"{folder}/histograms"
            ),
        ],
    )
    return overview
