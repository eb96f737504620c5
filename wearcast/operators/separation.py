"""Class separation (healthy vs. failing) for individual sensors and sensor pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.columns import LABEL, READING_ID
from wearcast.functions.common import classify_by_thresholds, summary_row_number
from wearcast.functions.randomness import DEFAULT_SEED, random_key
from wearcast.operators.correlation import filter_pairs, unpivot_pairs, per_class
from wearcast.operators.quantiles import SummarisedSeries
from wearcast.runtime import create_local_dataframe

# Lower thresholds and labels for effect sizes (Cohen's d) and median gaps (percent).
EFFECT_BANDS = ((0.8, "strong"), (0.5, "medium"))
GAP_BANDS = ((15, "large"), (5, "moderate"))

# Half the width of a box plot's notch, in units of IQR / sqrt(n): about a 95% interval.
NOTCH_FACTOR = 1.57

# The sensor pairs that best separate failing machines from healthy ones.
KEY_PAIRS = (
    ("vibration_rms", "temperature_motor"),
    ("rul_hours", "temperature_motor"),
    ("vibration_rms", "rul_hours"),
)
SCATTER_POINTS = 3000


def effect_sizes(moments: DataFrame) -> DataFrame:
    """Rank sensors paired with the label by Cohen's d, dropping those where it is undefined."""
    pooled_std = F.expr("sqrt((variance_healthy + variance_failing) / 2)")
    renames = {
        "column_a": "sensor",
        "x_healthy": "mean_healthy",
        "x_failing": "mean_failing",
    }
    return (
        moments.where(F.col("column_b") == LABEL)
        .withColumnsRenamed(renames)
        .withColumn(
            "cohen_d",
            F.try_divide(F.expr("abs(mean_failing - mean_healthy)"), pooled_std),
        )
        .where(F.isnotnull("cohen_d"))
        .select(
            "sensor",
            "mean_healthy",
            "mean_failing",
            "cohen_d",
            classify_by_thresholds("cohen_d", EFFECT_BANDS, "weak").alias("strength"),
            F.expr("if(mean_failing > mean_healthy, 'higher', 'lower') AS direction"),
            summary_row_number(F.desc("cohen_d"), "sensor").alias("separation_rank"),
        )
    )


def box_stats(class_stats: SummarisedSeries) -> DataFrame:
    """Compute notched box plot statistics per sensor and class."""
    whiskers = (
        class_stats.values()
        .groupBy("series")
        .agg(
            F.expr("min(least(q1, if(value >= low_fence, value, q1))) AS whisker_low"),
            F.expr(
                "max(greatest(q3, if(value <= high_fence, value, q3))) AS whisker_high"
            ),
        )
    )
    half_notch = f"{NOTCH_FACTOR}D * (q3 - q1) / sqrt(n)"
    boxes = whiskers.join(class_stats.table, "series").selectExpr(
        *("sensor", LABEL, "n", "q1", "median", "q3", "whisker_low", "whisker_high"),
        f"median - {half_notch} AS notch_low",
        f"median + {half_notch} AS notch_high",
    )
    window = Window.partitionBy("sensor")
    overlap = F.max("notch_low").over(window) <= F.min("notch_high").over(window)
    return boxes.withColumn(
        "notches_overlap", F.when(F.count("*").over(window) == 2, overlap)
    )


def class_medians(class_stats: SummarisedSeries) -> DataFrame:
    """Pivot per-class medians into ``median_healthy`` and ``median_failing`` for each sensor."""
    return class_stats.table.groupBy("sensor").agg(
        *per_class(F.max, "median", "median")
    )


def median_gaps(class_stats: SummarisedSeries) -> DataFrame:
    """Rank sensors by the absolute percentage change from the healthy to the failing median."""
    gap_pct = F.expr(
        "abs(median_failing - median_healthy) / coalesce(nullif(abs(median_healthy), 0), 1) * 100"
    )
    return (
        class_medians(class_stats)
        .withColumn("gap_pct", gap_pct)
        .where(F.isnotnull("gap_pct"))
        .withColumns(
            {
                "gap_size": classify_by_thresholds("gap_pct", GAP_BANDS, "small"),
                "direction": F.expr(
                    "if(median_failing > median_healthy, 'up', 'down')"
                ),
                "gap_rank": summary_row_number(F.desc("gap_pct"), "sensor"),
            }
        )
    )


def centroids(
    moments: DataFrame, pairs: Sequence[tuple[str, str]] = KEY_PAIRS
) -> DataFrame:
    """Return the class centroids for each sensor pair and their distance along each axis."""
    return filter_pairs(moments, pairs).selectExpr(
        "column_a AS x_sensor",
        "column_b AS y_sensor",
        *("n_healthy", "n_failing", "x_healthy", "y_healthy", "x_failing", "y_failing"),
        "abs(x_failing - x_healthy) AS x_gap",
        "abs(y_failing - y_healthy) AS y_gap",
    )


def scatter_sample(
    readings: DataFrame,
    moments: DataFrame,
    pairs: Sequence[tuple[str, str]] = KEY_PAIRS,
    sample_size: int = SCATTER_POINTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``sample_size`` readings per sensor pair by taking the lowest random keys.

    Each pair's row count in ``moments`` gives an estimated key cutoff. The pre-filter adds a margin
    of twelve standard deviations, so only slightly more than ``sample_size`` rows per pair are
    shuffled and ranked.
    """
    n_candidates = sample_size + 12 * math.sqrt(sample_size) + 100
    cutoff_rows = [
        (
            pairs.index((x, y)),
            x,
            y,
            min(int(2**64 * n_candidates / max(n, 1)), 2**64 - 1) - 2**63,
        )
        for x, y, n in filter_pairs(moments, pairs)
        .select("column_a", "column_b", "n")
        .collect()
    ]
    cutoffs = create_local_dataframe(
        readings.sparkSession,
        cutoff_rows,
        "pair int, x_sensor string, y_sensor string, last_lot bigint",
    )
    sort_key = random_key("scatter", seed, "pair", READING_ID)
    return (
        unpivot_pairs(readings, pairs, READING_ID, LABEL)
        .join(F.broadcast(cutoffs), "pair")
        .where(sort_key <= F.col("last_lot"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("pair").orderBy(sort_key))
        )
        .where(F.col("place") <= sample_size)
        .select("x_sensor", "y_sensor", READING_ID, "x", "y", LABEL)
    )
