"""Range-partition a corpus into ordered shards of nearly equal byte size using histogram sort.

Candidate boundaries are prefixes of the sort key. Each pass computes exact byte and row counts
between them across all partitions, then refines only the ranges where a boundary is still too far
from its target. Passes read only keys and sizes. The documents are shuffled once, at the end.

The same procedure splits each shard into pieces. Each task sorts one piece and takes its row offset
from the histogram counts, so a shard does not have to fit in a single task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.common import array_literal
from wearcast.llm.documents import passthrough_struct, shuffle_partitions, text_or_empty
from wearcast.runtime import cached

N_SHARDS = 24
TOLERANCE = 0.002
ROW_OVERHEAD_BYTES = 8

PIECE_BYTES = 2**28
MAX_PIECES = 2**15
PROBES_PER_PASS = 4096

# Keys are uppercase hex strings, so these sentinels sort before and after every key.
_FIRST_KEY, _PAST_LAST_KEY = "", "G"
# Spark part file names contain the writer's partition index and a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


class _Boundary(NamedTuple):
    """A boundary key with the cumulative byte and row counts of all smaller keys."""

    key: str
    n_bytes: int
    n_rows: int


class _KeyRange(NamedTuple):
    """A histogram bucket between two adjacent boundaries, with keys from ``low`` to ``high``."""

    low: str
    high: str
    start: _Boundary
    end: _Boundary

    def nearest_cut(self, target: float) -> _Boundary:
        return min(
            self.start, self.end, key=lambda boundary: abs(boundary.n_bytes - target)
        )


def _sort_key(order: Sequence[Column | str]) -> Column:
    """Encode integer columns as one order-preserving string, treating null as the minimum value."""
    min_long = F.lit(-(2**63))
    unsigned = (
        F.coalesce(col, min_long).cast("bigint").bitwiseXOR(min_long) for col in order
    )
    return F.concat(*(F.lpad(F.hex(col), 16, "0") for col in unsigned))


def _refine_key_ranges(
    sizes: DataFrame, buckets: Sequence[_KeyRange], depth: int
) -> tuple[list[_KeyRange], int]:
    """Split ``depth``-digit prefix buckets on a longer prefix; return the new buckets and depth."""
    common_prefix_len = min(
        len(commonprefix([bucket.low, bucket.high])) for bucket in buckets
    )
    new_depth = common_prefix_len + max(
        1, int(math.log2(PROBES_PER_PASS / len(buckets))) // 4
    )
    start_by_prefix = {bucket.low[:depth]: bucket.start for bucket in buckets}
    prefixes = sizes.sparkSession.range(1).select(
        F.explode(array_literal(start_by_prefix, "string")).alias("prefix")
    )
    histogram = (
        sizes.join(
            F.broadcast(prefixes), F.expr(f"left(key, {depth}) = prefix"), "left_semi"
        )
        .groupBy(F.expr(f"left(key, {new_depth})"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    refined = []
    for _, low, high, n_bytes, n_rows in sorted(histogram.collect()):
        start = start_by_prefix[low[:depth]]
        end = _Boundary(
            high + _PAST_LAST_KEY, start.n_bytes + n_bytes, start.n_rows + n_rows
        )
        refined.append(_KeyRange(low, high, start, end))
        start_by_prefix[low[:depth]] = end
    return refined, new_depth


def _find_boundaries(
    sizes: DataFrame, full_range: _KeyRange, targets: Sequence[tuple[float, float]]
) -> list[_Boundary]:
    """For each (byte offset, max error), find a boundary within that error, or the nearest one."""
    target_buckets = [full_range] * len(targets)
    depth = 0
    while unresolved := [
        i
        for i, (bucket, (target, max_error)) in enumerate(zip(target_buckets, targets))
        if bucket.low < bucket.high
        and abs(bucket.nearest_cut(target).n_bytes - target) > max_error
    ]:
        buckets, depth = _refine_key_ranges(
            sizes, sorted({target_buckets[i] for i in unresolved}), depth
        )
        starts = [bucket.start.n_bytes for bucket in buckets]
        for i in unresolved:
            target_buckets[i] = buckets[bisect_right(starts, targets[i][0]) - 1]
    return [
        bucket.nearest_cut(target)
        for bucket, (target, _) in zip(target_buckets, targets)
    ]


def _plan_pieces(
    sizes: DataFrame, n_shards: int, tolerance: float
) -> list[tuple[str, int, int]]:
    """Return the first key, shard and first slot of each piece, in key order."""
    totals = sizes.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    low, high, n_bytes, n_rows = totals.first()
    if not n_rows:
        return [(_FIRST_KEY, 0, 0)]
    full_range = _KeyRange(
        low,
        high,
        _Boundary(_FIRST_KEY, 0, 0),
        _Boundary(high + _PAST_LAST_KEY, n_bytes, n_rows),
    )

    def split_evenly(n_parts: int, rel_tolerance: float) -> list[_Boundary]:
        step = n_bytes / n_parts
        return _find_boundaries(
            sizes,
            full_range,
            [(i * step, rel_tolerance * step) for i in range(n_parts)],
        )

    shard_starts = sorted(split_evenly(n_shards, tolerance))
    n_pieces = min(max(shuffle_partitions(sizes), n_bytes // PIECE_BYTES), MAX_PIECES)
    pieces = []
    for boundary in sorted({*shard_starts, *split_evenly(n_pieces, 0.25)}):
        shard = bisect_right(shard_starts, boundary) - 1
        pieces.append(
            (boundary.key, shard, boundary.n_rows - shard_starts[shard].n_rows)
        )
    return pieces


def _find_piece_index(key: Column, first_keys: Sequence[str]) -> Column:
    """Binary-search ``first_keys`` for the index of the last entry that is at most ``key``."""
    bounds = array_literal(first_keys, "string")
    steps = F.lit([2**bit for bit in reversed(range(len(first_keys).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def stored_order(docs: DataFrame) -> list[Column] | None:
    """Return an ``order`` that preserves a sorted Parquet table's row order for any input splits.

    Files that do not follow Spark's part file naming sort first, each kept contiguous. Returns
    None if ``docs`` is not read from files.
    """
    try:
        file = docs.metadataColumn("_metadata")
    except AnalysisException:
        return None
    indices = (
        F.regexp_extract(file.file_name, _PART_FILE_PATTERN, group) for group in (1, 2)
    )
    return [
        *(n.try_cast("bigint") for n in indices),
        F.xxhash64(file.file_path),
        file.row_index,
    ]


def assign_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    tolerance: float = TOLERANCE,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous, zero-based row index within the shard).

    Shards are ranges over the integer columns in ``order``. The default is the text hash, then the
    id: a deterministic pseudorandom order that keeps duplicate texts adjacent. Each boundary is
    within ``tolerance`` times the shard size of its target byte offset, or as close as whole rows
    allow. A group of duplicate texts is split only if no boundary outside it is close enough.

    ``size`` is the text's UTF-8 byte length (0 if null) plus 8. Nulls in ``order`` sort first. Tied
    rows share a shard but get distinct slots. Some shards are empty if there are too few rows or a
    text is larger than a shard. Other columns pass through unless they have one of the three new
    names. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    key = _sort_key(order or [F.xxhash64(text_or_empty()), "doc_id"]).alias("key")
    with cached(docs.select(key, size)) as sizes:
        first_keys, shards, first_slots = zip(*_plan_pieces(sizes, n_shards, tolerance))
    row_index = F.row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
    return (
        docs.select(passthrough_struct(docs, "size", "shard", "slot"), key, size)
        .withColumn("piece", _find_piece_index(F.col("key"), first_keys))
        .repartitionById(len(first_keys), "piece")
        .select(
            "row.*",
            "size",
            F.get(array_literal(shards, "int"), "piece").alias("shard"),
            (F.get(array_literal(first_slots, "bigint"), "piece") + row_index).alias(
                "slot"
            ),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory without another shuffle.

    Reading the files in ``shard=<n>`` in name order returns the shard's rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
