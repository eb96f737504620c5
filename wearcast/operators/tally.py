"""Daily pre-aggregated counts that count-based reports can reuse without rescanning readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.common import day_of

_ROW_COUNT_COLUMN = "tallied_rows"


def daily_counts(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and non-null values by ``keys`` and day; the output ``ts`` holds the day."""
    value_cols = readings.drop("ts", *keys).columns
    non_null_counts = (F.count(name).alias(f"tallied_{name}") for name in value_cols)
    by_day = readings.groupBy(*keys, day_of("ts").alias("ts"))
    return by_day.agg(F.count("*").alias(_ROW_COUNT_COLUMN), *non_null_counts)


def row_weight(df: DataFrame) -> Column:
    """Return the number of readings a row represents: its count if pre-aggregated, otherwise 1."""
    return F.col(_ROW_COUNT_COLUMN) if _ROW_COUNT_COLUMN in df.columns else F.lit(1)


def non_null_weight(df: DataFrame, column: str) -> Column:
    """Return the number of readings with a non-null ``column`` that a row represents."""
    if column in df.columns:
        return F.when(F.isnotnull(column), row_weight(df))
    return F.col(f"tallied_{column}")


def total(weight: Column) -> Column:
    """Sum the weights, returning 0 if there are none."""
    return F.coalesce(F.sum(weight), F.lit(0))
