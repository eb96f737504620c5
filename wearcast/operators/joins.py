"""Join helpers for skewed keys and for vector tables, whose size Spark underestimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20

# Approximate input limit per task in a shuffle join, so that sorting does not spill.
MAX_TASK_BYTES = 128 * 2**20

# Number of salt values, which caps how many tasks a single join key is spread over.
SALTS = 4096

_BYTES_PER_NUMBER = 8


def vector_width(df: DataFrame) -> int:
    """Return the length of ``features`` in the first row, or 0 if the row or column is missing."""
    first_row = (
        df.select(F.size("features")).first() if "features" in df.columns else None
    )
    return first_row[0] if first_row else 0


def _estimate_size_bytes(df: DataFrame, n_rows: int, width: int) -> int:
    return n_rows * (len(df.columns) + width) * _BYTES_PER_NUMBER


def fits_broadcast(df: DataFrame, n_rows: int, width: int) -> bool:
    """Check if ``n_rows`` numeric rows with one vector of ``width`` fit the broadcast limit."""
    return _estimate_size_bytes(df, n_rows, width) <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame, n_rows: int, width: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise.

    Spark's size estimate assumes one element per array. Without a hint, it would broadcast vector
    tables far larger than its broadcast threshold.
    """
    return df.hint("broadcast" if fits_broadcast(df, n_rows, width) else "merge")


def lookup_join(
    rows: DataFrame,
    n_rows: int,
    lookup: DataFrame,
    n_keys: int,
    key: str,
    width: int = 0,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row for each of ``n_keys`` join keys.

    Each side has at most one vector of length ``width``. If the join needs a shuffle, the partition
    count scales with the row count.
    """
    n_partitions = (
        _estimate_size_bytes(rows, max(n_rows, n_keys), width) // MAX_TASK_BYTES + 1
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_partitions > shuffle_partitions and not fits_broadcast(lookup, n_keys, width):
        rows = rows.repartition(n_partitions, key)
    return rows.join(with_join_hint(lookup, n_keys, width), key)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key, salting the keys to handle skew.

    The salt is a hash of the ``spread_by`` columns. Lookup rows are replicated only for salts that
    occur with their key, so rare keys add no overhead. ``rows`` is read twice.
    """
    salted_df = rows.withColumn("salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)))
    replicated = (
        salted_df.select(*keys, "salt")
        .distinct()
        .join(lookup.hint("merge"), list(keys))
    )
    return salted_df.join(replicated.hint("merge"), [*keys, "salt"]).drop("salt")
