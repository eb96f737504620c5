"""Rule-based maintenance alerts, raised when a reading crosses a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import READING_ID
from wearcast.functions.features import vibration_per_rpm
from wearcast.operators.quantiles import OrderStatistics
from wearcast.operators.series import by_sensor, unpivot_values


class AlertRule(NamedTuple):
    """Fires when ``feature`` is strictly above ``limit``, or below it if ``low_is_bad``."""

    name: str
    feature: str
    limit: float
    action: str
    low_is_bad: bool = False


FIXED_RULES = (
    AlertRule("low_life", "rul_hours", 20.0, "intervene_now", low_is_bad=True),
    AlertRule("overheating", "temperature_motor", 70.0, "check_cooling"),
    AlertRule("overdue", "hours_since_maintenance", 400.0, "schedule_maintenance"),
)


def learned_rules(readings: DataFrame) -> list[AlertRule]:
    """Derive the vibration rule from the historical upper outlier fence; empty without data."""
    ratios = readings.select(vibration_per_rpm().alias("vibration_per_rpm"))
    summaries = OrderStatistics(by_sensor(ratios, ratios.columns)).summaries()
    return [
        AlertRule("high_vibration", feature, summary.high_fence, "inspect_mechanics")
        for (feature,), summary in summaries.items()
    ]


def raise_alerts(readings: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per reading and triggered rule. Null values never trigger a rule."""

    def lookup_rule_field(field: str) -> Column:
        cases = (F.when(F.col("rule_name") == r.name, getattr(r, field)) for r in rules)
        return F.coalesce(*cases)

    def get_triggering_value(rule: AlertRule) -> Column:
        value = F.col(rule.feature)
        is_triggered = value < rule.limit if rule.low_is_bad else value > rule.limit
        return F.when(is_triggered, value).alias(rule.name)

    id_columns = [READING_ID, "machine_id", "ts"]
    observed = readings.withColumn("vibration_per_rpm", vibration_per_rpm()).select(
        *id_columns, *map(get_triggering_value, rules)
    )
    return unpivot_values(
        observed, [rule.name for rule in rules], *id_columns, name="rule_name"
    ).select(
        *(READING_ID, "rule_name", "machine_id", "ts"),
        F.col("value").alias("observed"),
        lookup_rule_field("limit").alias("limit_value"),
        lookup_rule_field("action").alias("action"),
    )
