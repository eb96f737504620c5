"""Pearson correlations with pairwise deletion: each pair uses the rows where neither is null.

Reports are derived from ``pair_moments``, so that any number of them can share one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import LABEL
from wearcast.functions.common import (
    classify_by_thresholds,
    percent,
    summary_row_number,
    zero_if_constant,
)
from wearcast.runtime import create_local_dataframe

# Absolute feature-label correlation thresholds above which each strength level applies.
STRENGTH_BANDS = ((0.3, "strong"), (0.15, "moderate"))

# Sensor pairs with an absolute correlation above this threshold are flagged as collinear.
COLLINEAR_LIMIT = 0.5


def unpivot_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], *id_columns: str
) -> DataFrame:
    """Unpivot to ``id_columns``, a ``pair`` index, ``x`` and ``y``, dropping pairs with a null."""
    xs, ys = (
        ", ".join(f"double(`{name}`)" for name in columns) for columns in zip(*pairs)
    )
    return (
        df.selectExpr(*id_columns, f"array({xs}) AS xs", f"array({ys}) AS ys")
        .selectExpr(*id_columns, "ys", "posexplode(xs) AS (pair, x)")
        .selectExpr(*id_columns, "pair", "x", "ys[pair] AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
    )


def per_class(
    aggregate: Callable[[Column], Column], column: str, prefix: str
) -> list[Column]:
    """Aggregate ``column`` per class, as ``<prefix>_healthy`` and ``<prefix>_failing``."""
    return [
        aggregate(F.when(F.col(LABEL) == label, F.col(column))).alias(
            f"{prefix}_{class_name}"
        )
        for label, class_name in enumerate(("healthy", "failing"))
    ]


def label_pairs(features: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each feature with the label."""
    return [(feature, LABEL) for feature in features]


def all_pairs(sensors: Sequence[str]) -> list[tuple[str, str]]:
    """Return all unordered pairs among the sensors and the label."""
    return list(combinations([*sensors, LABEL], 2))


def pair_moments(labelled: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``n`` and ``r`` per pair, plus per-class counts, means and ``column_a`` variance.

    ``r`` is null if either column is constant. Aggregates that no report selects are pruned.
    """
    # The built-in corr raises on a constant column in ANSI mode, so derive r from the covariance.
    stddev_product = zero_if_constant(F.stddev_pop, "x") * zero_if_constant(
        F.stddev_pop, "y"
    )
    moments = (
        unpivot_pairs(labelled, pairs, LABEL)
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.try_divide(F.covar_pop("x", "y"), stddev_product).alias("r"),
            *per_class(F.count, "x", "n"),
            *per_class(F.avg, "x", "x"),
            *per_class(F.avg, "y", "y"),
            *per_class(partial(zero_if_constant, F.var_samp), "x", "variance"),
        )
    )
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    pair_names = create_local_dataframe(
        labelled.sparkSession, rows, "pair int, column_a string, column_b string"
    )
    return pair_names.join(moments, "pair", "left").fillna(
        0, ["n", "n_healthy", "n_failing"]
    )


def filter_pairs(moments: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Filter ``moments`` to the given column pairs."""
    return moments.where(
        F.concat_ws(" ", "column_a", "column_b").isin(*map(" ".join, pairs))
    )


def correlation_matrix(
    moments: DataFrame, sensors: Sequence[str], target: str
) -> DataFrame:
    """Return ``all_pairs`` correlations, naming the label ``target`` and flagging collinearity."""
    is_target = F.col("column_b") == LABEL
    return filter_pairs(moments, all_pairs(sensors)).select(
        "column_a",
        F.when(is_target, target).otherwise(F.col("column_b")).alias("column_b"),
        F.col("n").alias("n_pairs"),
        "r",
        F.coalesce(~is_target & (F.abs("r") > COLLINEAR_LIMIT), F.lit(False)).alias(
            "collinear"
        ),
    )


def label_correlations(moments: DataFrame) -> DataFrame:
    """Rank features by their absolute correlation with the label."""
    abs_r = F.abs("r")
    return moments.where(F.col("column_b") == LABEL).select(
        F.col("column_a").alias("feature"),
        "n",
        "r",
        classify_by_thresholds(abs_r, STRENGTH_BANDS, "weak").alias("strength"),
        F.expr(
            "CASE WHEN r > 0 THEN 'positive' WHEN r <= 0 THEN 'negative' END AS direction"
        ),
        summary_row_number(abs_r.desc_nulls_last(), "column_a").alias("signal_rank"),
    )


def correlation_gain(labelled: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Compute each derived feature's gain in absolute label correlation over its source sensor."""
    moments = pair_moments(labelled, label_pairs([*sources, *sources.values()]))

    def get_correlation(column: str) -> Column:
        return F.max(F.when(F.col("column_a") == column, F.col("r")))

    feature_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(sensor).alias("source_sensor"),
            get_correlation(feature).alias("feature_r"),
            get_correlation(sensor).alias("source_r"),
        )
        for feature, sensor in sources.items()
    ]
    gain = percent(F.abs("feature_r") - F.abs("source_r"), F.abs("source_r"))
    correlations = moments.agg(F.array(*feature_structs).alias("rows")).select(
        F.inline("rows")
    )
    return correlations.withColumn("gain_pct", gain)
