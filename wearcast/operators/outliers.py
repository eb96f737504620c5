"""Detect outliers with Tukey's fences and assess whether they are noise or early failure signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.columns import LABEL
from wearcast.operators.histograms import histogram
from wearcast.operators.quantiles import FENCES, SummarisedSeries, summarise
from wearcast.operators.series import Series

# Thresholds on the ratio of outlier to inlier failure rate. Outliers are predictive above
# SIGNAL_RATIO and suspect below SUSPECT_RATIO.
SIGNAL_RATIO = 1.5
SUSPECT_RATIO = 0.5
NOTABLE_OUTLIER_COUNT = 100

INLIER_BINS = 40
OUTLIER_BINS = 20

# Maximum relative rank error for approximate quartiles.
RANK_ERROR = 0.001

_IS_OUTLIER = "value < low_fence OR value > high_fence"


def outlier_inlier_stats(sensors: SummarisedSeries) -> DataFrame:
    """Compute the count, failure rate and value range of outliers and inliers per ``series``."""

    def build_aggs(group: str, predicate: str) -> list[Column]:
        failure_pct = f"try_divide(100D * count_if({predicate} AND {LABEL} = 1), count_if({predicate}))"
        value = f"if({predicate}, value, NULL)"
        return [
            F.expr(f"count_if({predicate}) AS n_{group}s"),
            F.expr(f"coalesce({failure_pct}, 0) AS {group}_failure_pct"),
            F.expr(f"array(min({value}), max({value})) AS {group}_range"),
        ]

    return (
        sensors.values(LABEL)
        .withColumn("is_outlier", F.expr(_IS_OUTLIER))
        .groupBy("series")
        .agg(
            *build_aggs("outlier", "is_outlier"),
            *build_aggs("inlier", "NOT is_outlier"),
        )
    )


def outlier_report(
    sensors: SummarisedSeries, stats_df: DataFrame, n_rows: int
) -> DataFrame:
    """Recommend how to handle each sensor's outliers.

    ``stats_df`` is the output of ``outlier_inlier_stats`` for a table of ``n_rows`` rows.
    """
    n_outliers = F.col("n_outliers")
    outlier_failure_pct = F.col("outlier_failure_pct")
    inlier_failure_pct = F.col("inlier_failure_pct")
    advice = (
        F.when(n_outliers == 0, "no_outliers")
        .when(outlier_failure_pct > inlier_failure_pct * SIGNAL_RATIO, "keep_signal")
        .when(outlier_failure_pct < inlier_failure_pct * SUSPECT_RATIO, "check")
        .otherwise("keep_neutral")
    )
    # Null values are neither inliers nor outliers, but count towards the outlier_pct denominator.
    return stats_df.join(sensors.table, "series").select(
        "sensor",
        "q1",
        "q3",
        *FENCES,
        n_outliers,
        (n_outliers * 100.0 / n_rows).alias("outlier_pct"),
        outlier_failure_pct,
        inlier_failure_pct,
        advice.alias("advice"),
        (n_outliers > NOTABLE_OUTLIER_COUNT).alias("notable"),
        F.count_if(advice == "keep_signal")
        .over(Window.partitionBy())
        .alias("n_signal_sensors"),
    )


def outlier_histograms(sensors: SummarisedSeries, stats_df: DataFrame) -> DataFrame:
    """Compute an inlier histogram and a coarser outlier histogram for each sensor."""
    expressions, bins, ranges = {}, {}, {}
    sensor_stats = stats_df.join(sensors.table, "series")
    bounds = sensor_stats.select("sensor", *FENCES, "inlier_range", "outlier_range")
    for sensor, low, high, inlier_range, outlier_range in bounds.collect():
        value = F.col(sensor)
        expressions[sensor, False] = F.when(value.between(low, high), value)
        expressions[sensor, True] = F.when(~value.between(low, high), value)
        bins |= {(sensor, False): INLIER_BINS, (sensor, True): OUTLIER_BINS}
        ranges |= {(sensor, False): inlier_range, (sensor, True): outlier_range}
    series = Series(
        sensors.series.rows, {"sensor": "string", "is_outlier": "boolean"}, expressions
    )
    return histogram(series, bins, ranges).drop("density")


def estimated_fences(series: Series) -> DataFrame:
    """Return quartiles within ``RANK_ERROR``, their fences, and the exact count outside them."""
    estimates = summarise(series, RANK_ERROR)
    n_outliers = F.expr(f"count_if({_IS_OUTLIER}) AS n_outliers")
    outlier_counts = estimates.values().groupBy("series").agg(n_outliers)
    return estimates.table.join(outlier_counts, "series").drop("series", "mean", "std")
