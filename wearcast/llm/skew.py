"""A salted join that mitigates data skew by distributing hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 128
MAX_SALTS = 8192
MAX_HOT_KEYS = 2048


def salt_count(n_rows: Column | str) -> Column:
    """Return the number of salt values for a key with ``n_rows`` rows."""
    return F.least(F.ceil(F.try_divide(n_rows, F.lit(ROWS_PER_SALT))), F.lit(MAX_SALTS))


def assign_salt(n_salts: Column, spread_by: Sequence[str]) -> Column:
    """Compute the salt for a row on the skewed side by hashing the ``spread_by`` columns."""
    return F.pmod(F.xxhash64(*spread_by), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Replicate a row on the non-skewed side once per salt value."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that tolerates arbitrary join key skew in ``left``.

    Only the ``MAX_HOT_KEYS`` most frequent keys are broadcast and salted; no other key can hold
    more than ``1 / MAX_HOT_KEYS`` of the rows. ``left`` is read twice, so it should be materialized.
    """
    keys = list(keys)
    hot_keys = F.broadcast(
        left.groupBy(keys)
        .agg(F.count("*").alias("key_rows"))
        .where(F.col("key_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("key_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = salt_count(F.coalesce("key_rows", F.lit(1)))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "salt", assign_salt(n_salts, spread_by)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "salt", explode_salts(n_salts)
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop(
        "key_rows", "salt"
    )
