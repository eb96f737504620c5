"""Map failure probabilities to predictions, risk levels and maintenance recommendations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Models are compared at a neutral threshold. In production a missed failure costs far more than a
# false alarm, so the serving threshold is low and recall is monitored against a target.
DEFAULT_THRESHOLD = 0.5
SERVICE_THRESHOLD = 0.05
RECALL_TARGET = 0.9

# Inclusive lower probability bounds of the risk levels above "low".
MODERATE_RISK = 0.2
HIGH_RISK = 0.5
CRITICAL_RISK = 0.75


def prediction(threshold: float, probability_col: str = "probability") -> Column:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return (F.col(probability_col) >= threshold).cast("int")


def risk_level(probability_col: str = "probability") -> Column:
    """Bucket the probability into low, moderate, high or critical, preserving nulls."""
    p = F.col(probability_col)
    return (
        F.when(p >= CRITICAL_RISK, "critical")
        .when(p >= HIGH_RISK, "high")
        .when(p >= MODERATE_RISK, "moderate")
        .when(p.isNotNull(), "low")
    )


def recommendation(threshold: float, probability_col: str = "probability") -> Column:
    """Return the recommended action. A high risk below the threshold still yields ``stop``."""
    p = F.col(probability_col)
    action_if_positive = F.when(p >= CRITICAL_RISK, "stop").otherwise("intervene")
    action_if_negative = (
        F.when(p >= HIGH_RISK, "stop")
        .when(p >= MODERATE_RISK, "inspect_72h")
        .otherwise("no_action")
    )
    return F.when(p >= threshold, action_if_positive).when(
        p < threshold, action_if_negative
    )


def decision_columns(threshold: float) -> dict[str, Column]:
    """Build the response columns from ``probability``. Only the reported probability is rounded."""
    if not 0.0 <= threshold <= 1.0:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    predicted = prediction(threshold)
    return {
        "prediction": predicted,
        "verdict": F.when(predicted == 1, "Failure likely within 24 hours").when(
            predicted == 0, "No failure detected"
        ),
        "probability_failure": F.round("probability", 4),
        "risk_level": risk_level(),
        "threshold_used": F.lit(float(threshold)),
        "recommendation": recommendation(threshold),
    }
