"""Sessionize each machine's consecutive failing readings into failure episodes.

Readings are ordered by machine and time and split into even range buckets, so a skewed machine or
an arbitrarily long episode is spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.columns import LABEL, READING_ID
from wearcast.operators.ordering import with_range_buckets, running_totals, with_next
from wearcast.runtime import materialize

# A longer gap between consecutive failing readings starts a new episode.
MAX_GAP_HOURS = 24

_TIMELINE_COLUMNS = ("machine_id", "ts", READING_ID)


def _with_episode(timeline: DataFrame) -> DataFrame:
    """Return the failing rows with an ``episode`` ID: the number of episodes that ended earlier."""
    episode_continues = F.expr(
        f"next.{LABEL} = 1 AND next.machine_id = machine_id "
        f"AND next.ts <= ts + INTERVAL {MAX_GAP_HOURS} HOURS"
    )
    failing = materialize(
        with_next(
            timeline,
            timeline,
            [],
            F.struct(*_TIMELINE_COLUMNS),
            F.struct("machine_id", "ts", LABEL),
        )
        .where(F.col(LABEL) == 1)
        .withColumn("is_last", F.when(episode_continues, 0).otherwise(1))
        .drop("next")
    )
    cumulative = running_totals(failing, [], _TIMELINE_COLUMNS, {"episode": "is_last"})
    return cumulative.withColumn("episode", F.col("episode") - F.col("is_last"))


def failure_episodes(failing: DataFrame, healthy: DataFrame) -> DataFrame:
    """Return one row per episode of ``failing`` readings, which need an ``is_alarm`` column.

    A ``healthy`` reading of the same machine ends an episode. ``warning_hours`` is the time from
    the first alarm to the episode's last reading, and ``repair_cost`` is its maximum cost estimate.
    """
    failures = materialize(
        failing.select(*_TIMELINE_COLUMNS, LABEL, "is_alarm", "estimated_repair_cost")
    )
    readings = failures.unionByName(
        healthy.select(*_TIMELINE_COLUMNS, LABEL), allowMissingColumns=True
    )
    warning_seconds = "double(CAST(end_ts - first_alarm_ts AS DECIMAL(20, 6)))"
    return (
        _with_episode(with_range_buckets(readings, *_TIMELINE_COLUMNS))
        .groupBy("machine_id", "episode")
        .agg(
            F.min(F.struct("ts", READING_ID)).alias("first"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_readings"),
            F.count_if("is_alarm").alias("n_alarms"),
            F.expr("min(ts) FILTER (WHERE is_alarm) AS first_alarm_ts"),
            F.max("estimated_repair_cost").alias("repair_cost"),
        )
        .selectExpr(
            f"first.{READING_ID} AS first_reading_id",
            "machine_id",
            "first.ts AS start_ts",
            *("end_ts", "n_readings", "n_alarms"),
            "n_alarms = 0 AS is_missed",
            "first_alarm_ts",
            f"{warning_seconds} / 3600 AS warning_hours",
            "repair_cost",
        )
    )
