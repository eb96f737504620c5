"""Upsert micro-batches into a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearcast.sources.ledger import Ledger
from wearcast.streaming.runner import Pace, run_stream


class UpsertTable:
    """A table at ``<folder>/state`` with one row per key.

    ``combine`` reduces a DataFrame with the table's columns to one row per key and must not depend
    on row order. Each batch appends only its own combined rows, which are merged with existing
    rows on read and during ledger compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        *partition_by: str,
    ):
        self._folder, self._combine = folder, combine
        self._ledger = Ledger(spark, f"{folder}/state", combine, partition_by)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Replaying a committed batch is a no-op."""
        self._ledger.append(batch_df, batch_id)

    def follow(self, stream_df: DataFrame, config: Pace) -> DataFrame:
        """Upsert each micro-batch of ``stream_df``, then return the stored table."""
        run_stream(stream_df, self.upsert, self._folder, config)
        return self.read(self._combine(stream_df).schema)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table, merging the stored rows into one row per key."""
        stored_df = self._ledger.read(schema)
        return self._combine(stored_df).select(stored_df.columns)
