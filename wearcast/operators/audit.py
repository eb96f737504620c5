"""Data profiling for a readings table: size, missing values, categories and class balance.

Functions that only count rows accept either raw readings or the output of ``daily_counts``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.columns import LABEL, READING_ID
from wearcast.functions.common import (
    day_of,
    classify_by_thresholds,
    percent,
    summary_row_number,
)
from wearcast.operators.quantiles import SUMMARY_STATS, SummarisedSeries
from wearcast.operators.series import unpivot_values
from wearcast.operators.tally import non_null_weight, row_weight, total
from wearcast.runtime import create_local_dataframe

# Columns with a higher percentage of missing values should be reviewed before imputation.
MISSING_LIMIT_PCT = 5

# Coefficient of variation thresholds, in percent, above which each dispersion level applies.
DISPERSION_BANDS = ((30, "high"), (10, "moderate"))


def profile_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the counts of rows and ``columns``, date range, machines and types."""
    # Pre-aggregate by machine to keep the scan in whole-stage codegen, which collect_set disables.
    machines = readings.groupBy("machine_id", "machine_type").agg(
        F.sum(row_weight(readings)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    machine_types = F.sort_array(F.collect_set("machine_type"))
    return machines.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"),
        F.lit(sum(name != READING_ID for name in columns)).alias("n_columns"),
        day_of(F.min("first_ts")).alias("first_day"),
        day_of(F.max("last_ts")).alias("last_day"),
        F.count_distinct("machine_id").alias("n_machines"),
        F.size(machine_types).cast("bigint").alias("n_types"),
        machine_types.alias("machine_types"),
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_missing`` and ``missing_pct`` for each ``column_name`` in a single scan."""
    count_exprs = (
        total(non_null_weight(df, column)).alias(column) for column in columns
    )
    non_null_counts = df.agg(total(row_weight(df)).alias("n_rows"), *count_exprs)
    n_missing = F.col("n_rows") - F.col("n_present")
    return non_null_counts.unpivot(
        "n_rows", list(columns), "column_name", "n_present"
    ).select(
        "column_name",
        n_missing.alias("n_missing"),
        percent(n_missing, "n_rows").alias("missing_pct"),
    )


def missing_values(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Rank the ``dtypes`` columns that have nulls, flagging those above ``MISSING_LIMIT_PCT``."""
    dtype_map = F.create_map(*(F.lit(text) for pair in dtypes.items() for text in pair))
    return (
        missing_counts(df, list(dtypes))
        .where("n_missing > 0")
        .select(
            "column_name",
            dtype_map[F.col("column_name")].alias("data_type"),
            "n_missing",
            "missing_pct",
            (F.col("missing_pct") > MISSING_LIMIT_PCT).alias("above_limit"),
            summary_row_number(F.desc("n_missing"), "column_name").alias(
                "missing_rank"
            ),
        )
    )


def describe(sensors: SummarisedSeries) -> DataFrame:
    """Return descriptive statistics and relative dispersion per sensor, even if it has no data."""
    all_sensors = create_local_dataframe(
        sensors.table.sparkSession, sensors.series.expressions, "sensor string"
    )
    cv_pct = F.expr("if(mean = 0, 0D, 100 * abs(try_divide(std, mean)))")
    return all_sensors.join(sensors.table, "sensor", "left").select(
        "sensor",
        F.coalesce("n", F.lit(0)).alias("n"),
        *SUMMARY_STATS,
        cv_pct.alias("cv_pct"),
        classify_by_thresholds(cv_pct, DISPERSION_BANDS, "low").alias("dispersion"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, percentage and rank of each non-null value in categorical ``columns``."""
    window = Window.partitionBy("column_name")
    return (
        unpivot_values(
            df.withColumn("weight", row_weight(df)),
            columns,
            "weight",
            name="column_name",
        )
        .groupBy("column_name", F.col("value").alias("category"))
        .agg(F.sum("weight").alias("n"))
        .withColumn("share_pct", percent("n", F.sum("n").over(window)))
        .withColumn(
            "count_rank", F.row_number().over(window.orderBy(F.desc("n"), "category"))
        )
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return one row with class imbalance metrics and the accuracy of always predicting healthy."""
    weight, label = row_weight(labelled), F.col(LABEL)
    counts = labelled.agg(
        total(weight * (1 - label)).alias("n_healthy"),
        total(weight * label).alias("n_failing"),
    )
    n_rows = F.col("n_healthy") + F.col("n_failing")
    return counts.withColumns(
        {
            "failing_pct": percent("n_failing", n_rows),
            "naive_accuracy_pct": percent("n_healthy", n_rows),
            "imbalance_ratio": F.try_divide("n_healthy", "n_failing"),
            "whole_ratio": F.expr("n_healthy DIV nullif(n_failing, 0)"),
        }
    )
