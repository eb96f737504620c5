"""Latest reading per machine, and what-if scenarios applied to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sensor overrides for each what-if scenario. Unlisted sensors keep their measured values.
SCENARIOS = {
    "as_measured": {},
    "healthy": {
        "vibration_rms": 0.8,
        "temperature_motor": 42.0,
        "hours_since_maintenance": 50.0,
        "rul_hours": 120.0,
    },
    "watch": {
        "vibration_rms": 3.0,
        "temperature_motor": 65.0,
        "hours_since_maintenance": 300.0,
        "rul_hours": 30.0,
    },
    "critical": {
        "vibration_rms": 8.5,
        "temperature_motor": 85.0,
        "hours_since_maintenance": 600.0,
        "rul_hours": 5.0,
    },
}


@dataclass(frozen=True)
class CustomScenario:
    """User-defined overrides. Fields left as ``None`` keep their measured values."""

    vibration_rms: float | None = None
    temperature_motor: float | None = None
    current_phase_avg: float | None = None
    pressure_level: float | None = None
    rpm: float | None = None
    hours_since_maintenance: float | None = None
    ambient_temp: float | None = None
    rul_hours: float | None = None
    machine_type: str | None = None
    operating_mode: str | None = None

    def with_standard_scenarios(self) -> dict[str, dict]:
        """Return ``SCENARIOS``, plus a ``custom`` scenario if any field is set."""
        overrides = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        return SCENARIOS | ({"custom": overrides} if overrides else {})


AS_MEASURED = CustomScenario()


def latest_per_machine(
    rows: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``machine_id``, ``order`` and ``columns`` of each machine's latest row by ``order``.

    Partial aggregation keeps one row per machine in each task before the shuffle, avoiding skew.
    """
    latest = F.max(F.struct(*order, *columns)).alias("latest")
    return rows.groupBy("machine_id").agg(latest).select("machine_id", "latest.*")


def apply_scenarios(
    readings: DataFrame, scenarios: Mapping[str, Mapping[str, float | str]] = SCENARIOS
) -> DataFrame:
    """Return one row per reading and ``scenario``, with the scenario's overrides applied."""

    def apply_overrides(sensor: str) -> Column:
        cases = (
            F.when(F.col("scenario") == name, overrides[sensor])
            for name, overrides in scenarios.items()
            if sensor in overrides
        )
        return F.coalesce(*cases, sensor)

    updates = {
        sensor: apply_overrides(sensor) for sensor in set().union(*scenarios.values())
    }
    return readings.withColumn(
        "scenario", F.explode(F.lit(list(scenarios)))
    ).withColumns(updates)
