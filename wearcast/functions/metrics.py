"""Classification metrics as column expressions over confusion matrix counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _divide_or_zero(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def precision_recall_f1(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the given count columns; each is 0 when undefined."""
    return {
        "precision": _divide_or_zero(tp, f"{tp} + {fp}"),
        "recall": _divide_or_zero(tp, f"{tp} + {fn}"),
        "f1": _divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def accuracy() -> Column:
    """Compute the fraction of correct predictions from ``tp``, ``fp``, ``fn`` and ``tn``."""
    return _divide_or_zero("tp + tn", "tp + fp + fn + tn")
