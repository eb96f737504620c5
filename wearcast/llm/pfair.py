"""Compute a Pfair schedule over weighted lanes in parallel.

At weight w, a lane's block j (0-based) is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline.

The rule looks sequential, but it depends on a bounded history. Look back from a slot by a block's
maximum wait: all blocks released by then are due before that slot, so for blocks due after it only
their count matters, not the order they were scheduled in. A segment of slots can therefore warm up
from an estimated queue that much earlier, and is exact from its own first slot on.

A lane with a very low weight makes that warm-up as long as the schedule. The queue is then derived
from the backlog instead: the number of blocks pending before a slot does not depend on the order,
and they are the lowest-priority blocks for which the backlog has had capacity ever since release.

A lane may have several members, each with the lane's weight. Their blocks share release times and
deadlines, so they are scheduled round-robin within the lane and need only one queue entry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions.common import array_literal, with_pushdown_barrier

# Number of slots scheduled within a single row.
FRAME_SLOTS = 256
# Above this warm-up length, queues are derived from the backlog. Both methods give the same order.
LONGEST_RUN_UP = 4096


def _multiply_divide(
    value: Column, factor: Column | int, divisor: Column | int, up: bool = False
) -> Column:
    """Return ``value * factor / divisor`` as an integer, exact even for products beyond 64 bits."""
    product = value.cast("decimal(19, 0)") * factor
    return F.call_function(
        "div", product + divisor - 1 if up else product, F.lit(divisor)
    )


def release_slot(block: Column, share: Column, period: int) -> Column:
    """Return the first eligible slot of a block whose lane gets ``share`` slots per ``period``."""
    return _multiply_divide(block, period, share).alias("release")


def deadline_slot(block: Column, share: Column, period: int) -> Column:
    """Return a block's exclusive deadline: it must be scheduled before this slot."""
    return _multiply_divide(block + 1, period, share, up=True).alias("deadline")


def _active_lanes(shares: Sequence[int], members: Sequence[int]) -> Column:
    """Return the lanes with a positive share as (``lane``, ``share``, ``members``) structs."""
    sizes = array_literal(members, "bigint")
    lanes = F.transform(
        array_literal(shares, "bigint"),
        lambda share, i: F.struct(
            i.alias("lane"), share.alias("share"), sizes[i].alias("members")
        ),
    )
    return F.filter(lanes, lambda lane: lane.share > 0)


def _make_queue_entry(lane: Column, turn: Column, period: int) -> Column:
    """Build the queue entry for a lane's next block. Entries sort by deadline, then by lane."""
    block = F.call_function("div", turn, lane.members)
    return F.struct(
        deadline_slot(block, lane.share, period),
        lane.lane.alias("lane"),
        release_slot(block, lane.share, period),
        lane.share.alias("share"),
        lane.members.alias("members"),
        turn.alias("turn"),
    )


def _slot_range(start: Column, end: Column, step: int = 1) -> Column:
    return F.filter(F.sequence(start, end, F.lit(step)), lambda slot: slot < end)


def _highest_priority_block(queue: Column, slot: Column) -> Column:
    return F.array_min(F.filter(queue, lambda block: block.release <= slot))


def _advance_queue(queue: Column, slot: Column, period: int) -> Column:
    """Advance by one slot, replacing the highest-priority block with the next one in its lane."""

    def replace_block(blocks: Column, scheduled: Column) -> Column:
        successor = _make_queue_entry(scheduled, scheduled.turn + 1, period)
        return F.transform(
            blocks, lambda b: F.when(b.lane == scheduled.lane, successor).otherwise(b)
        )

    return F.aggregate(
        F.array(_highest_priority_block(queue, slot)), queue, replace_block
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _queue_at(first_slot: Column, lanes: Column, period: int, max_wait: int) -> Column:
    """Compute the queue before ``first_slot`` by warming up from a state where no lane is ahead."""
    start = F.greatest(first_slot - max_wait, F.lit(0))
    initial_queue = F.transform(
        lanes,
        lambda lane: _make_queue_entry(
            lane, _multiply_divide(start, lane.share, period) * lane.members, period
        ),
    )
    return F.aggregate(
        _slot_range(_total(initial_queue.turn), first_slot),
        initial_queue,
        lambda queue, slot: _advance_queue(queue, F.greatest(slot, start), period),
    )


def _queues_from_backlog(
    segments: DataFrame, lanes: Column, period: int, segment_slots: int
) -> DataFrame:
    """Derive the ``queue`` before each ``first`` slot, spaced ``segment_slots`` apart from 0."""

    def count_released(lane: Column, slot: Column) -> Column:
        return _multiply_divide(slot, lane.share, period, up=True) * lane.members

    def backlog_at(slot: Column) -> Column:
        return (
            _total(F.transform("lanes", lambda lane: count_released(lane, slot))) - slot
        )

    def defer_blocks(blocks: Column, candidate: Column) -> Column:
        def apply_deferral(entries: Column, n: Column) -> Column:
            return F.transform(
                entries,
                lambda b: b.withField(
                    "room",
                    F.when(b.release >= candidate.release, b.room - n).otherwise(
                        b.room
                    ),
                ).withField(
                    "turn",
                    F.when(b.lane == candidate.lane, b.turn - n).otherwise(b.turn),
                ),
            )

        capacity = F.array_min(
            F.filter(blocks, lambda b: b.release >= candidate.release).room
        )
        return F.aggregate(
            F.array(F.least(capacity, candidate.members)), blocks, apply_deferral
        )

    first_slot = F.col("first")
    blocks = F.col("blocks")
    # Element n is the backlog n slots before the segment's first slot.
    backlog = F.transform(
        F.sequence(first_slot, F.greatest(first_slot - segment_slots + 1, F.lit(0))),
        backlog_at,
    )
    last_released = F.transform(
        "lanes",
        lambda lane: _make_queue_entry(
            lane, count_released(lane, first_slot) - 1, period
        ),
    )
    min_backlog = F.expr(
        "array_min(slice(backlog, 1, greatest(least(first - block.release, n), 1)))"
    )
    since_release = Window.partitionBy("block.lane", "block.turn").orderBy("first")
    last_scheduled = F.aggregate(F.sort_array(blocks, asc=False), blocks, defer_blocks)
    return (
        segments.withColumn("lanes", with_pushdown_barrier(lanes))
        .withColumn("backlog", with_pushdown_barrier(backlog))
        .select(
            "first",
            "backlog",
            F.size("backlog").alias("n"),
            F.explode(last_released).alias("block"),
        )
        .select("first", "block", min_backlog.alias("room"))
        .withColumn("room", F.min("room").over(since_release))
        # There are few rows but each is expensive, so Spark must not coalesce their partitions.
        .repartition(segments.sparkSession.sparkContext.defaultParallelism * 4, "first")
        .groupBy("first")
        .agg(F.collect_list(F.struct("block.*", "room")).alias("blocks"))
        .select(
            "first",
            F.transform(
                last_scheduled, lambda b: _make_queue_entry(b, b.turn + 1, period)
            ).alias("queue"),
        )
    )


def pfair_order(
    spark: SparkSession,
    shares: Sequence[int],
    n_slots: int,
    frame_slots: int = FRAME_SLOTS,
    members: Sequence[int] | None = None,
) -> DataFrame:
    """Return each ``slot`` below ``n_slots`` with its ``lane`` and that lane's 0-based ``turn``.

    Lanes are indices into ``shares``, and deadline ties go to the lowest index. In a lane with k
    ``members`` (default 1), a turn is block ``turn // k`` of member ``turn % k``. The result is
    empty if no share is positive.
    """
    if not any(shares):
        return spark.createDataFrame([], "slot bigint, lane int, turn bigint")
    members = members or [1] * len(shares)
    lanes = _active_lanes(shares, members)
    period = math.sumprod(shares, members)
    max_wait = period // min(filter(None, shares)) + 2
    use_warmup = max_wait <= LONGEST_RUN_UP
    # A segment costs at least as much as its initial queue, so total work is linear in the slots.
    min_segment_slots = (
        max_wait if use_warmup else max(len(shares), math.isqrt(n_slots))
    )
    segment_slots = -(-min_segment_slots // frame_slots) * frame_slots

    first_slot = F.col("first")
    segments = spark.range(0, n_slots, segment_slots).toDF("first")
    if use_warmup:
        segment_queues = segments.withColumn(
            "queue", _queue_at(first_slot, lanes, period, max_wait)
        )
    else:
        segment_queues = _queues_from_backlog(segments, lanes, period, segment_slots)

    def append_frame_queue(queues: Column, start: Column) -> Column:
        slots = _slot_range(start, start + frame_slots)
        queue = F.element_at(queues, -1)
        return F.array_append(
            queues, F.aggregate(slots, queue, lambda q, s: _advance_queue(q, s, period))
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        order = F.array_append(state.order, _highest_priority_block(state.queue, slot))
        return F.struct(
            _advance_queue(state.queue, slot, period).alias("queue"),
            order.alias("order"),
        )

    frame_queues = F.aggregate(
        _slot_range(first_slot, first_slot + segment_slots - frame_slots, frame_slots),
        F.array("queue"),
        append_frame_queue,
    )
    initial_state = F.struct("queue", F.slice("queue", 1, 0).alias("order"))
    final_state = F.aggregate(
        _slot_range(first_slot, first_slot + frame_slots), initial_state, schedule_slot
    )
    return (
        segment_queues.select(
            "first", F.posexplode(frame_queues).alias("frame", "queue")
        )
        .withColumn("first", first_slot + F.col("frame") * frame_slots)
        .withColumn("outcome", with_pushdown_barrier(final_state))
        .select("first", F.posexplode("outcome.order").alias("step", "block"))
        .selectExpr("first + step AS slot", "block.lane", "block.turn")
        .where(F.col("slot") < n_slots)
    )
