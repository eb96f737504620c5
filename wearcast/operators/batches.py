"""Aggregate per-machine predictions into batch request results.

``items`` are the rows of ``sources.requests.parse_batch_requests``, each with a ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcomes(items: DataFrame) -> DataFrame:
    """Return each batch's ``status`` and counts, with null for counts that do not apply."""
    batch_counts = items.groupBy("batch_id").agg(
        F.count("item_no").alias("total"),
        F.expr("count_if(NOT is_valid) AS n_invalid"),
        F.expr("count_if(item_no IS NOT NULL AND prediction = 1) AS at_risk"),
    )
    status = F.expr(
        "if(n_invalid = 0, 'scored', if(total = 0, 'malformed', 'invalid'))"
    )
    return batch_counts.withColumn("status", status).selectExpr(
        "batch_id",
        "status",
        "if(status = 'malformed', NULL, total) AS total",
        "if(status = 'malformed', NULL, n_invalid) AS n_invalid",
        "if(status = 'scored', at_risk, NULL) AS at_risk",
        "if(status = 'scored', total - at_risk, NULL) AS safe",
    )


def responses(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts per fully valid batch, with its items' ``columns`` as ``predictions``.

    Each batch arrived as a single row, which bounds the size of the collected list.
    """
    item_struct = F.when(F.isnotnull("item_no"), F.struct("item_no", *columns))
    return (
        items.groupBy("batch_id")
        .agg(
            F.bool_and("is_valid").alias("is_accepted"),
            F.count("item_no").alias("total"),
            F.expr("count_if(item_no IS NOT NULL AND prediction = 1) AS at_risk"),
            F.sort_array(F.collect_list(item_struct)).alias("predictions"),
        )
        .where("is_accepted")
        .selectExpr(
            "batch_id", "total", "at_risk", "total - at_risk AS safe", "predictions"
        )
    )
