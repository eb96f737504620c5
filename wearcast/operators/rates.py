"""Failure rates by group and over time.

All rates derive from counts, so map-side aggregation handles skew: a machine or type with most of
the rows still shuffles only one row per task. Inputs can be raw readings or ``daily_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.columns import CATEGORICAL_FEATURES, LABEL, OPERATING_MODES
from wearcast.functions.common import (
    day_of,
    format_year_month,
    month_of,
    percent,
    summary_row_number,
)
from wearcast.operators.tally import row_weight
from wearcast.runtime import create_local_dataframe

# Maps each dimension to its grouping columns and the spread in failure rates (percentage points)
# below which its groups are considered homogeneous.
DIMENSIONS = {
    "machine_type": (("machine_type",), 3.0),
    "operating_mode": (("operating_mode",), None),
    "machine_id": (("machine_id",), 5.0),
    "type_and_mode": (("machine_type", "operating_mode"), None),
}

# Drift compares the first and last DRIFT_PERIODS periods; under STABLE_DRIFT_POINTS it is stable.
DRIFT_PERIODS = 3
STABLE_DRIFT_POINTS = 2.0
DRIFT_GRAINS = ("month", "day")

_FLEET_KEYS = ("machine_id", *CATEGORICAL_FEATURES)


def with_failure_pct(counts: DataFrame) -> DataFrame:
    """Add ``failure_pct`` to a table with ``n_failing`` and ``n_readings``."""
    return counts.withColumn("failure_pct", percent("n_failing", "n_readings"))


def failure_rates(labelled: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_readings``, ``n_failing`` and ``failure_pct`` per group, excluding null keys."""
    weight = row_weight(labelled)
    counts = (
        labelled.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("n_readings"),
            F.sum(weight * F.col(LABEL)).alias("n_failing"),
        )
    )
    return with_failure_pct(counts)


def ranked_rates(labelled: DataFrame, category_col: str) -> DataFrame:
    """Rank the values of a categorical column by ascending failure rate."""
    rates = failure_rates(labelled, category_col)
    return rates.withColumn(
        "rate_rank", summary_row_number("failure_pct", category_col)
    )


def risk_shares(labelled: DataFrame, category_col: str) -> DataFrame:
    """Compute each category's failure rate and its percentage of the sum of all rates."""
    rate_sum = F.sum("failure_pct").over(Window.partitionBy())
    rates = failure_rates(labelled, category_col)
    return rates.withColumn("risk_share_pct", percent("failure_pct", rate_sum))


def _counts_by_machine(readings: DataFrame) -> DataFrame:
    """Pre-aggregate ``n`` and ``failing`` by machine, type and mode for later rollups."""
    weight = row_weight(readings)
    counts = (F.sum(weight).alias("n"), F.sum(weight * F.col(LABEL)).alias("failing"))
    return readings.groupBy(*_FLEET_KEYS).agg(*counts)


def rate_extremes(readings: DataFrame) -> DataFrame:
    """Find the riskiest and safest group for each of ``DIMENSIONS``; break ties by smallest key."""

    def build_group_key(
        name: str, keys: Sequence[str], spread_threshold: float | None
    ) -> Column:
        values = (
            F.when(F.lit(key in keys), F.col(key)).alias(key) for key in _FLEET_KEYS
        )
        threshold = F.lit(spread_threshold).cast("double").alias("alike_under")
        has_all_keys = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        return F.when(
            has_all_keys, F.struct(F.lit(name).alias("dimension"), threshold, *values)
        )

    group_keys = F.array(
        *(build_group_key(name, *spec) for name, spec in DIMENSIONS.items())
    )
    group_label = F.concat_ws("/", *(F.col(key).cast("string") for key in _FLEET_KEYS))
    rate = F.col("rate")
    spread = F.max(rate) - F.min(rate)
    return (
        _counts_by_machine(readings)
        .select("n", "failing", F.inline(F.array_compact(group_keys)))
        .groupBy("dimension", "alike_under", *_FLEET_KEYS)
        .agg(percent(F.sum("failing"), F.sum("n")).alias("rate"))
        .groupBy("dimension")
        .agg(
            F.min_by(group_label, F.struct(-rate, *_FLEET_KEYS)).alias("riskiest"),
            F.max(rate).alias("riskiest_pct"),
            F.min_by(group_label, F.struct(rate, *_FLEET_KEYS)).alias("safest"),
            F.min(rate).alias("safest_pct"),
            spread.alias("spread_points"),
            (spread < F.max("alike_under")).alias("homogeneous"),
        )
    )


def rate_grid(
    labelled: DataFrame,
    index: str = "machine_type",
    columns: str = "operating_mode",
    levels: Sequence[str] = OPERATING_MODES,
) -> DataFrame:
    """Pivot failure rates into one ``<level>_pct`` column per level; empty cells are null."""

    def compute_level_rate(level: str) -> Column:
        weight = F.when(F.col(columns) == level, row_weight(labelled))
        return percent(F.sum(weight * F.col(LABEL)), F.sum(weight)).alias(
            f"{level}_pct"
        )

    valid_rows = labelled.where(F.isnotnull(index) & F.col(columns).isin(*levels))
    return valid_rows.groupBy(index).agg(*map(compute_level_rate, levels))


def monthly_rates(readings: DataFrame) -> DataFrame:
    """Compute the failure rate per calendar month and the unweighted mean across months."""
    rates = failure_rates(readings.withColumn("month", month_of("ts")), "month")
    return rates.withColumns(
        {
            "month": format_year_month("month"),
            "mean_monthly_pct": F.avg("failure_pct").over(Window.partitionBy()),
        }
    )


def rate_drift(readings: DataFrame) -> DataFrame:
    """Compare failure rates in the earliest and latest periods, by month and day, in one scan."""
    periods = with_failure_pct(
        failure_rates(readings.withColumn("day", day_of("ts")), "day")
        .withColumn("month", month_of("day"))
        .unpivot(["n_readings", "n_failing"], list(DRIFT_GRAINS), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_failing").alias("n_failing"),
        )
    )
    rate = F.col("failure_pct")

    def first_n_rates(order: Column) -> Column:
        row_num = F.row_number().over(Window.partitionBy("grain").orderBy(order))
        return F.when(row_num <= DRIFT_PERIODS, rate)

    rates = periods.withColumns(
        {
            "early": first_n_rates(F.asc("period")),
            "late": first_n_rates(F.desc("period")),
        }
    )
    drift = F.avg("late") - F.avg("early")
    all_grains = create_local_dataframe(
        readings.sparkSession, zip(DRIFT_GRAINS), "grain string"
    )
    by_grain = all_grains.join(rates, "grain", "left").groupBy("grain")
    return by_grain.agg(
        F.count(rate).alias("n_periods"),
        F.avg(rate).alias("mean_pct"),
        F.avg("early").alias("first_pct"),
        F.avg("late").alias("last_pct"),
        drift.alias("drift_points"),
        percent(F.stddev_samp(rate), F.avg(rate)).alias("cv_pct"),
        (F.abs(drift) < STABLE_DRIFT_POINTS).alias("is_stable"),
    )


def fleet_overview(readings: DataFrame) -> DataFrame:
    """Count readings, failures and machines overall, by machine type and by operating mode."""
    # Both branches below read the same shuffle of per-machine counts, so there is only one scan.
    machine_counts = _counts_by_machine(readings)
    aggregates = [
        F.expr("coalesce(sum(n), 0) AS n_readings"),
        F.expr("coalesce(sum(failing), 0) AS n_failing"),
        F.expr("coalesce(sum(n - failing), 0) AS n_healthy"),
        percent(F.sum("failing"), F.sum("n")).alias("failure_pct"),
        F.count_distinct("machine_id").alias("n_machines"),
    ]
    overall = machine_counts.agg(
        F.expr("'overall' AS section"), F.expr("'all' AS segment"), *aggregates
    )
    segments = (
        machine_counts.unpivot(
            ["machine_id", "n", "failing"],
            list(CATEGORICAL_FEATURES),
            "section",
            "segment",
        )
        .where(F.isnotnull("segment"))
        .groupBy("section", "segment")
        .agg(*aggregates)
    )
    return overall.unionByName(segments)
