"""Engineered feature definitions shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vibration_per_rpm(*, missing_rpm_is_one: bool = False) -> Column:
    """Return vibration divided by rpm, with rpm clamped to a minimum of 1.

    In training, a null rpm yields a null ratio, which is imputed like any other missing value. The
    scoring service sets ``missing_rpm_is_one`` to divide by 1 instead.
    """
    ratio = F.col("vibration_rms") / F.greatest("rpm", F.lit(1.0))
    return ratio if missing_rpm_is_one else F.when(F.isnotnull("rpm"), ratio)


def engineered_features(*, missing_rpm_is_one: bool = False) -> dict[str, Column]:
    """Return the engineered feature expressions keyed by name, for ``DataFrame.withColumns``."""
    return {
        "temp_relative": F.col("temperature_motor") - F.col("ambient_temp"),
        "vibration_per_rpm": vibration_per_rpm(missing_rpm_is_one=missing_rpm_is_one),
        "maintenance_stress": F.log1p("hours_since_maintenance"),
    }
