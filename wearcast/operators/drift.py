"""Feature drift between a model's training data and its live inputs.

Numeric features use the exact Kolmogorov-Smirnov distance, categorical features total variation
distance. Training data is aggregated once for all months. Equal values are combined before any
shuffle, and running totals use range buckets, so no feature is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.columns import ALL_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wearcast.functions.common import percent
from wearcast.operators.ordering import BUCKET, with_range_buckets, running_totals
from wearcast.operators.series import unpivot_values
from wearcast.runtime import materialize


def _value_counts(combined: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature value in the training data (``in_train``) and per month (``months``)."""
    month_count = F.when(
        F.isnotnull("month"), F.struct("month", F.col("count").alias("in_live"))
    )
    return (
        unpivot_values(combined, features, "month", name="feature")
        .groupBy("feature", "value", "month")
        .count()
        .groupBy("feature", "value")
        .agg(
            F.expr("sum(if(month IS NULL, count, 0)) AS in_train"),
            F.collect_list(month_count).alias("months"),
        )
    )


def _numeric_distances(combined: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per month and numeric feature.

    A month's empirical CDF is flat between its values, so the gap peaks at or just below one.
    """
    counts = with_range_buckets(
        _value_counts(combined, NUMERIC_FEATURES), "feature", "value"
    )
    live_counts = materialize(
        running_totals(counts, ["feature"], ["value"], {"train": "in_train"}).select(
            "feature",
            "value",
            BUCKET,
            "in_train",
            "train",
            "train_total",
            F.inline("months"),
        )
    )
    cdf_gap_at = "abs(try_divide(train, train_total) - live / live_total)"
    cdf_gap_below = (
        "abs(try_divide(train - in_train, train_total) - (live - in_live) / live_total)"
    )
    return (
        running_totals(
            live_counts, ["month", "feature"], ["value"], {"live": "in_live"}
        )
        .groupBy("month", "feature")
        .agg(F.expr(f"max(greatest({cdf_gap_at}, {cdf_gap_below})) AS distance"))
    )


def _categorical_distances(combined: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the total variation distance per month and categorical feature.

    Both distributions sum to 1, so half the L1 distance equals the sum of the positive differences.
    """
    freq_diff = "in_live / live_values - try_divide(in_train, train_values)"
    return (
        _value_counts(combined, CATEGORICAL_FEATURES)
        .select("feature", "in_train", F.inline("months"))
        .join(sizes, ["month", "feature"])
        .groupBy("month", "feature")
        .agg(F.expr(f"sum(if({freq_diff} < 0, 0, {freq_diff})) AS distance"))
    )


def _count_rows_and_values(df: DataFrame, dataset: str, *keys: str) -> DataFrame:
    non_null_counts = (F.count(feature).alias(feature) for feature in ALL_FEATURES)
    counts = df.groupBy(*keys).agg(F.count("*").alias(f"n_{dataset}"), *non_null_counts)
    return counts.unpivot(
        [*keys, f"n_{dataset}"], list(ALL_FEATURES), "feature", f"{dataset}_values"
    )


def input_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """Return row counts, null percentages and drift ``distance`` per live ``month`` and feature.

    The distance ignores nulls, and is null if either dataset has no non-null values.
    """
    live = materialize(live.select("month", *ALL_FEATURES))
    combined = live.unionByName(train.select(*ALL_FEATURES), allowMissingColumns=True)
    sizes = materialize(
        _count_rows_and_values(live, "live", "month").join(
            _count_rows_and_values(train, "train"), "feature"
        )
    )
    distances = _numeric_distances(combined).union(
        _categorical_distances(combined, sizes)
    )
    return sizes.join(distances, ["month", "feature"], "left").select(
        *("month", "feature", "n_train", "n_live"),
        percent(F.expr("n_train - train_values"), "n_train").alias("train_missing_pct"),
        percent(F.expr("n_live - live_values"), "n_live").alias("live_missing_pct"),
        "distance",
    )
