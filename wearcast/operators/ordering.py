"""Running totals and ranks over tables too large to sort in one task.

An ordered window over a whole group runs in a single task. These operators split the sort order
into buckets, run the window within each bucket, and add the offset from preceding buckets using a
table with one row per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.runtime import materialize

BUCKET = "order_bucket"

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
) -> DataFrame:
    """Add the running total ``<name>`` and the grand total ``<name>_total`` of each amount.

    Totals are grouped by ``keys`` and accumulated by ascending ``BUCKET``, then by ``order``.
    ``df`` is read twice, so it must be deterministic.
    """
    bucket_keys = [*keys, BUCKET]
    bucket_window = Window.partitionBy(*keys).orderBy(BUCKET)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets, bucket_keys)
        .withColumns(
            {name: F.expr(f"{name} + coalesce({name}_before, 0)") for name in amounts}
        )
        .drop(*(f"{name}_before" for name in amounts))
    )


def with_next(
    df: DataFrame, source: DataFrame, keys: Sequence[str], order: Column, value: Column
) -> DataFrame:
    """Add ``next``, the ``value`` of the following row in the group, or null for the last row.

    The last row of a bucket needs the first value of the next bucket. These come from ``source``,
    which has the same rows as ``df`` but may omit columns that are expensive to compute.
    """
    bucket_keys = [*keys, BUCKET]
    next_bucket_values = (
        source.groupBy(*bucket_keys)
        .agg(F.min_by(value, order).alias("head"))
        .withColumn(
            "head", F.lead("head").over(Window.partitionBy(*keys).orderBy(BUCKET))
        )
    )
    return (
        df.withColumn(
            "next", F.lead(value).over(Window.partitionBy(*bucket_keys).orderBy(order))
        )
        .join(next_bucket_values, bucket_keys)
        .withColumn("next", F.coalesce("next", "head"))
        .drop("head")
    )


def quantile_splits(df: DataFrame, column: str) -> list[float]:
    """Return splits that divide a numeric column into similarly sized buckets, even if skewed."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(MIN_BUCKETS, shuffle_partitions)
    edges = df.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.5 / n_buckets
    )
    return [-math.inf, *sorted(set(edges) or {0.0}), math.inf]


def bucket_descending(df: DataFrame, column: str, splits: list[float]) -> DataFrame:
    """Add a ``BUCKET`` id that increases as ``column`` decreases."""
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET, handleInvalid="keep"
    )
    # A non-nullable bucket stops joins from inferring a null filter that would recompute it.
    return bucketizer.transform(df).withColumn(
        BUCKET, F.expr(f"coalesce(-int({BUCKET}), 0)")
    )


def with_random_position(
    df: DataFrame, sort_key: Column, n_rows: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``position`` within each group of ``n_rows`` rows, by a random ``sort_key``."""
    n_buckets = max(MIN_BUCKETS, n_rows // ROWS_PER_BUCKET)
    bucketed = df.withColumn(BUCKET, F.pmod(sort_key, F.lit(n_buckets)))
    numbered = running_totals(bucketed, keys, [sort_key], {"position": F.lit(1)})
    return numbered.withColumn("position", F.col("position") - 1).drop(
        BUCKET, "position_total"
    )


def with_range_buckets(df: DataFrame, *order: Column | str) -> DataFrame:
    """Materialize ``df`` with a ``BUCKET`` that increases with ``order``. ``df`` is read twice."""
    # Range boundaries are resampled on every execution; materializing keeps them stable.
    return materialize(
        df.repartitionByRange(*order).withColumn(BUCKET, F.spark_partition_id())
    )


def with_rank(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a global 1-based rank by ``order``, which must be unique per row."""
    numbered = running_totals(
        with_range_buckets(df, *order), [], order, {name: F.lit(1)}
    )
    return numbered.drop(BUCKET, f"{name}_total")
