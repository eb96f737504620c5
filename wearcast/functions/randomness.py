"""Deterministic, hash-based random values.

Each value is a hash of the seed, a salt naming its purpose, and the row's key columns. Values are
independent of row order and partitioning, and stable across task retries.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_key(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit sort key, collision-free for a single bigint id so rows never tie."""
    return F.xxhash64(F.lit(zlib.crc32(salt.encode())), F.lit(seed), *key_cols)


def random_fraction(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(random_key(salt, seed, *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_index(size: int, salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform integer in ``[0, size)``."""
    return F.pmod(random_key(salt, seed, *key_cols), F.lit(size))
