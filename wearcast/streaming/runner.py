"""Run a streaming query in micro-batches, with its checkpoint stored alongside its output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    Without an ``interval``, the query processes all available files and terminates. With one, such
    as "1 minute", it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    config: Pace,
) -> None:
    """Call ``handle_batch`` with each micro-batch and its ID, resuming from the last checkpoint.

    After a failure, the uncommitted batch is replayed with the same rows and ID, so the handler
    must be idempotent.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
