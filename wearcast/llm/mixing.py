"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, whose release times and deadlines are derived from
its weight. Each slot is assigned to the released block with the earliest deadline. This keeps every
source less than one block from its target after any number of slots.

With integer shares the schedule is periodic, and its period is the sum of the shares. One cycle is
stored as a DataFrame, which may be as large as the corpus. Documents join to it to get their slots.

Weights may also be a DataFrame, which supports any number of sources. Sources of equal weight are
grouped as members of one scheduling lane, where each keeps its own blocks, release times and
deadlines. Only the lanes are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.common import array_literal
from wearcast.functions.randomness import DEFAULT_SEED, random_key
from wearcast.llm.documents import passthrough_struct, shuffle_partitions
from wearcast.llm.pfair import deadline_slot, pfair_order, release_slot
from wearcast.llm.skew import explode_salts, salted_join, assign_salt, salt_count
from wearcast.operators.ordering import (
    BUCKET,
    ROWS_PER_BUCKET,
    with_range_buckets,
    running_totals,
)
from wearcast.runtime import materialize

BLOCK_ROWS = 2
# Fractional weights are rounded to one part in this many, which is also the minimum positive share.
WEIGHT_PARTS = 1_000_000

_ADDED_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


class Weights(NamedTuple):
    """Relative weights of the ``named`` sources, and one shared by all ``others`` and null."""

    named: Mapping[str, float]
    others: float = 0


def capped_weights(
    docs: DataFrame, cap: float = 1.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Weight sources by row count, capped at ``cap`` times the mean row count per source.

    Returns one row per ``source``, including null, with the number of rows it contributes as its
    ``weight``. Sources within the limit, rounded up to an integer, keep all their rows. Larger ones
    are downsampled to the full blocks that fit in it, or to the limit if that is less than a block.
    """
    if cap <= 0 or block_rows < 1:
        raise ValueError("the cap must be positive, and a block has at least one row")
    sizes = materialize(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    total, n_sources = sizes.agg(F.sum("count"), F.count("*")).first()
    limit = math.ceil(cap * total / n_sources) if n_sources else 0
    capped_rows = limit // block_rows * block_rows or limit
    weight = F.when(F.col("count") > limit, capped_rows).otherwise(F.col("count"))
    return sizes.select("source", weight.alias("weight"))


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Reduce the weights to the smallest integers with the same proportions."""
    total = sum(weights)
    if min(weights) < 0 or total <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    if min(filter(None, weights)) * WEIGHT_PARTS < total:
        raise ValueError(
            f"positive weights must be at least 1 / {WEIGHT_PARTS} of their sum"
        )
    if any(weight % 1 for weight in weights):
        weights = [round(weight / total * WEIGHT_PARTS) for weight in weights]
    divisor = math.gcd(*map(int, weights))
    return [int(weight) // divisor for weight in weights]


def _lookup_by_lane(values: Sequence[int]) -> Column:
    return F.get(array_literal(values, "bigint"), "lane")


def _count_rows_per_lane(
    cycle: DataFrame, shares: Sequence[int], row_counts: Sequence[int], block_rows: int
) -> list[int]:
    """Count the rows each lane contributes before the first row that any lane cannot supply."""
    if not any(shares):
        return [0] * len(shares)
    period = sum(shares)
    mix_rows = (
        cycle.withColumns(
            {"share": _lookup_by_lane(shares), "supply": _lookup_by_lane(row_counts)}
        )
        .withColumn("block", F.expr(f"supply DIV {block_rows}"))
        .where("turn = block % share")
        .selectExpr(
            f"min((block DIV share * {period} + slot - block) * {block_rows} + supply)"
        )
        .first()[0]
    )
    n_cycles, remainder = divmod(mix_rows, period * block_rows)
    rows_in_slot = F.expr(
        f"least(greatest({remainder} - slot * {block_rows}, 0), {block_rows})"
    )
    partial_counts = dict(cycle.groupBy("lane").agg(F.sum(rows_in_slot)).collect())
    return [
        n_cycles * share * block_rows + partial_counts.get(lane, 0)
        for lane, share in enumerate(shares)
    ]


def _lane_index(names: Sequence[str]) -> Column:
    """Return the 1-based index of a row's source in ``names``, or 0 if it is not listed."""
    position = F.array_position(
        array_literal(names, "string"), F.col("source").cast("string")
    )
    return F.coalesce(position, F.lit(0)).cast("int").alias("lane")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source_key")


def _n_buckets(df: DataFrame, n_rows: int) -> int:
    return max(4 * shuffle_partitions(df), n_rows // ROWS_PER_BUCKET)


def _assign_random_buckets(
    docs: DataFrame, key: Column, n_rows: int, seed: int
) -> DataFrame:
    """Return each ``row`` with its ``key``, a random ``draw`` and the ``BUCKET`` of that draw."""
    bucket_bits = _n_buckets(docs, n_rows).bit_length()
    sort_key = random_key("mixing", seed, "doc_id").alias("draw")
    rows = docs.select(passthrough_struct(docs, *_ADDED_COLUMNS), key, sort_key)
    return rows.withColumn(BUCKET, F.shiftright("draw", 64 - bucket_bits))


def _rank_within_key(bucketed: DataFrame, key: str) -> DataFrame:
    """Add each row's 0-based ``rank`` in a random ordering of the rows with the same ``key``."""
    order = ["draw", F.xxhash64(F.col("row").cast("string"))]
    ranked = running_totals(bucketed, [key], order, {"rank": F.lit(1)})
    return ranked.withColumn("rank", F.col("rank") - 1)


def _index_sources_by_weight(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the contributing sources with a 0-based ``member`` index within each ``weight``."""
    weight = F.col("weight")
    if not weights.where(weight.isNull() | (weight < 0) | (weight % 1 != 0)).isEmpty():
        raise ValueError("weights in a table must be whole numbers of rows")
    requested = weights.groupBy(_source_key()).agg(
        F.sum(weight.cast("bigint")).alias("weight")
    )
    sources = sizes.join(requested, "source_key").withColumn(
        "weight", F.least("weight", "supply")
    )
    bucketed = with_range_buckets(sources.where("weight > 0"), "weight", "source_key")
    numbered = running_totals(bucketed, ["weight"], ["source_key"], {"n": F.lit(1)})
    return materialize(
        numbered.selectExpr("source_key", "supply", "weight", "n - 1 AS member")
    )


def _build_source_cycle(
    members: DataFrame, block_rows: int
) -> tuple[DataFrame, int, int]:
    """Return a cycle in which each source supplies ``weight`` rows, plus its slot and row counts.

    Each slot maps to a (``weight``, ``member``, ``turn``) and has ``rows_before`` as its offset.
    """
    lanes = members.groupBy("weight").agg(
        F.count("*").alias("n"), F.min("source_key").alias("key")
    )
    lanes = sorted(lanes.collect(), key=lambda lane: lane.key)
    weights = [lane.weight for lane in lanes]
    sizes = [lane.n for lane in lanes]
    shares = [-(-weight // block_rows) for weight in weights]
    period = math.sumprod(shares, sizes)
    slots = pfair_order(members.sparkSession, shares, period, members=sizes).select(
        F.col("slot").alias("slot_in_cycle"),
        F.expr(f"slot DIV {period // _n_buckets(members, period) + 1}").alias(BUCKET),
        _lookup_by_lane(weights).alias("weight"),
        (F.col("turn") % _lookup_by_lane(sizes)).alias("member"),
        F.call_function("div", F.col("turn"), _lookup_by_lane(sizes)).alias("turn"),
    )
    n_rows = F.expr(f"least(weight - turn * {block_rows}, {block_rows})")
    # Spark underestimates the size of generated rows and would broadcast a cycle of any length.
    materialized = materialize(slots).hint("merge")
    cumulative = running_totals(materialized, [], ["slot_in_cycle"], {"rows": n_rows})
    row_offset = (F.col("rows") - n_rows).alias("rows_before")
    cycle = materialize(
        cumulative.select("weight", "member", "turn", "slot_in_cycle", row_offset)
    )
    return cycle, period, math.sumprod(weights, sizes)


def _mix_by_weight_table(
    docs: DataFrame, weights: DataFrame, block_rows: int, seed: int
) -> DataFrame:
    """Select the first cycle as the mix; surplus rows fill their source's slots in later cycles."""
    sizes = docs.groupBy(_source_key()).agg(F.count("*").alias("supply"))
    members = _index_sources_by_weight(sizes, weights)
    cycle, period, cycle_rows = _build_source_cycle(members, block_rows)

    share = F.expr(f"(weight + {block_rows - 1}) DIV {block_rows}")
    n_salts = salt_count(F.col("supply") / share)
    slot_lookup = (
        salted_join(cycle, members, ["weight", "member"], ["turn"])
        .withColumn("salt", explode_salts(n_salts))
        .groupBy("source_key", "turn", "salt")
        .agg(*(F.min(name).alias(name) for name in ("slot_in_cycle", "rows_before")))
    )
    bucketed = _assign_random_buckets(docs, _source_key(), docs.count(), seed)
    bucket_keys = ["source_key", BUCKET]
    # Join by bucket to avoid skew from large sources and another shuffle of the rows.
    bucket_weights = bucketed.select(bucket_keys).distinct().join(members, "source_key")
    block = F.col("lap") * share + F.col("turn")
    return (
        _rank_within_key(bucketed, "source_key")
        .join(bucket_weights, bucket_keys, "left")
        .withColumns(
            {"lap": F.expr("rank DIV weight"), "in_lap": F.expr("rank % weight")}
        )
        .withColumns(
            {
                "turn": F.expr(f"in_lap DIV {block_rows}"),
                "salt": assign_salt(n_salts, ["lap"]),
            }
        )
        # Rows without a weight never match; salt them by rank so they do not all go to one task.
        .withColumn("salt", F.coalesce("salt", "rank"))
        .join(slot_lookup.hint("merge"), ["source_key", "turn", "salt"], "left")
        .select(
            "row.*",
            F.coalesce(F.try_divide(share, F.lit(period)), F.lit(0.0)).alias(
                "target_share"
            ),
            block.alias("block"),
            release_slot(block, share, period),
            deadline_slot(block, share, period),
            F.expr(f"lap * {period} + slot_in_cycle AS slot"),
            F.expr(
                f"lap * {cycle_rows} + rows_before + in_lap % {block_rows} AS position"
            ),
            F.expr("lap <=> 0 AS selected"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_rows: int = BLOCK_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Schedule all documents so that sources are interleaved in proportion to ``weights``.

    Adds ``target_share``, the row's ``block`` within its source, that block's ``release``,
    ``deadline`` and ``slot``, the row's ``position`` in the mix, and ``selected``. The mix ends
    at the first row that a source cannot supply. Earlier rows are selected and have consecutive
    positions from 0. Later rows keep the position they would have had if the mix had continued.

    Integer weights, such as counts, are used exactly. Fractional weights are rounded to one part in
    ``WEIGHT_PARTS`` of their sum, and a positive weight below one part raises ``ValueError``.

    A DataFrame of ``source`` and ``weight``, such as from ``capped_weights``, may have any size. It
    sets how many rows each source contributes, up to its row count, and the mix ends once all have
    done so. A source's last block may then be partial; it counts as a full block for the shares and
    the one-block error bound.

    With ``Weights``, a null source falls under ``others``. Rows without a positive weight are not
    selected and have a null position, and weights of empty sources are ignored. Rows with null or
    duplicate ids get distinct positions. Document text is not required. Other columns are passed
    through unless their names clash with the added columns. Empty input gives an empty result.
    """
    if block_rows < 1:
        raise ValueError("a block has at least one row")
    if isinstance(weights, DataFrame):
        return _mix_by_weight_table(docs, weights, block_rows, seed)
    names = sorted(weights.named)
    lane = _lane_index(names)
    requested_shares = _to_integer_shares(
        [weights.others, *(weights.named[name] for name in names)]
    )
    counts_by_lane = dict(docs.groupBy(lane).count().collect())
    row_counts = [
        counts_by_lane.get(index, 0) for index in range(len(requested_shares))
    ]
    shares = [
        share if n_rows else 0 for share, n_rows in zip(requested_shares, row_counts)
    ]
    period = sum(shares)

    # The cycle is only needed up to the deadline of every lane's first missing row.
    deadlines = [
        (n // block_rows + 1) * period // share + 1
        for n, share in zip(row_counts, shares)
        if share
    ]
    cycle = materialize(
        pfair_order(docs.sparkSession, shares, min(period, max(deadlines, default=0)))
    )
    n_selected = _lookup_by_lane(
        _count_rows_per_lane(cycle, shares, row_counts, block_rows)
    )

    share = F.nullif(_lookup_by_lane(shares), F.lit(0))
    block = F.col("block")
    n_salts = salt_count(_lookup_by_lane(row_counts) / share)
    # Grouping tells Spark the join keys are unique, so it drops the join if the slots are unused.
    slot_lookup = (
        cycle.withColumn("salt", explode_salts(n_salts))
        .groupBy("lane", "turn", "salt")
        .agg(F.min("slot").alias("slot_in_cycle"))
    )
    return (
        _rank_within_key(
            _assign_random_buckets(docs, lane, sum(row_counts), seed), "lane"
        )
        .withColumns({"share": share, "block": F.expr(f"rank DIV {block_rows}")})
        .withColumns(
            {"turn": F.expr("block % share"), "salt": assign_salt(n_salts, ["block"])}
        )
        .join(slot_lookup.hint("merge"), ["lane", "turn", "salt"], "left")
        .withColumn("slot", F.expr(f"block DIV share * {period} + slot_in_cycle"))
        .select(
            "row.*",
            F.expr(f"coalesce(try_divide(share, {period}), 0) AS target_share"),
            "block",
            release_slot(block, F.col("share"), period),
            deadline_slot(block, F.col("share"), period),
            "slot",
            F.expr(f"slot * {block_rows} + rank % {block_rows} AS position"),
            (F.col("rank") < n_selected).alias("selected"),
        )
    )
