"""SimHash near-duplicate detection, using the codewords of a covering code as anchor points.

The Hamming code of length 31 has covering radius 1: every 31-bit value is within one bit flip of
exactly one codeword (its ``home``). Each fingerprint is replicated to every anchor within that
radius plus the threshold, which includes the nearest codewords of all its neighbours. At each
anchor it is compared with the fingerprints that have that anchor as their nearest codeword.

A single code over all 64 bits would need more than 100,000 replicas per fingerprint at distance 4.
Instead, each half gets its own anchors and a share of the threshold: fingerprints within 4 bits are
within 2 in the low half or within 1 in the high half. This gives 172 anchors, and comparing a pair
only at the larger of its two nearest codewords halves the replication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.components import EDGE_SCHEMA, connected_components, star_edges
from wearcast.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    keyed_texts,
    shuffle_partitions,
)
from wearcast.llm.skew import salted_join
from wearcast.llm.words import (
    Words,
    build_translation_table,
    chunk_slices,
    ragged_range,
    sliced,
)
from wearcast.runtime import materialize, create_local_dataframe

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

CODE_BITS = 31
COVERING_RADIUS = 1
# Approximate block size for comparing fingerprints that share a half.
BLOCK_SIZE = 256

_MAX_LOCAL_COMPARISONS = 1024
_COMPARISON_BATCH_SIZE = 2**20
_ALPHABET = build_translation_table(lower_case=True)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = Words(batch["text"], _ALPHABET)
        sizes = np.clip(words.counts, 1, shingle)
        n_shingles = words.counts - sizes + 1
        doc_idx, position = ragged_range(n_shingles)
        starts = words.first[doc_idx] + position
        hashes = words.digests(
            starts, sizes[doc_idx], xxhash.xxh64_digest, HASH_SEED
        ).reshape(-1, 8)
        bit_counts = [
            np.bincount(doc_idx * 256 + byte, minlength=len(batch) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.T
        ]
        bits = np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None])
        fingerprints = pa.array(bits.view(">i8").astype(np.int64))
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``ROW_KEY``, ``doc_id`` and 64-bit ``fingerprint`` (a bigint) of each row.

    A bit is set if it is set in the XXH64 of more than half the shingles. Words are split on ASCII
    whitespace, with A-Z lowercased. A short text forms one shingle; a text with no words gives 0.
    """
    schema = f"{ROW_KEY_SCHEMA}, doc_id bigint, fingerprint bigint"
    return keyed_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle=shingle_words), schema
    )


def _syndrome(bits: Column) -> Column:
    """XOR the 1-based positions of the set bits, giving 0 for a codeword, else the bit to flip."""
    positions = range(1, CODE_BITS + 1)
    masks = {
        parity_bit: sum(
            1 << (position - 1) for position in positions if position & parity_bit
        )
        for parity_bit in (1, 2, 4, 8, 16)
    }
    return sum(
        F.bit_count(bits.bitwiseAND(mask)) % 2 * parity_bit
        for parity_bit, mask in masks.items()
    )


def _half_thresholds(max_distance: int) -> list[int]:
    """Return each half's Hamming threshold; a pair that exceeds both exceeds ``max_distance``."""
    return [max_distance // 2, (max_distance - 1) // 2]


def _extract_code_bits(fingerprint: str) -> Column:
    """Extract the 31 code bits of the row's ``half``. Dropping one bit loses no matches."""
    return F.expr(f"int(shiftright({fingerprint}, 32 * half) & {2**CODE_BITS - 1})")


def _build_anchor_flip_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Map each half and syndrome to the ``flips`` that give a codeword within radius + threshold."""
    rows = [
        (
            half,
            reduce(xor, flipped, 0),
            sum(1 << (position - 1) for position in flipped),
        )
        for half, threshold in enumerate(_half_thresholds(max_distance))
        for n_flips in range(COVERING_RADIUS + threshold + 1)
        for flipped in combinations(range(1, CODE_BITS + 1), n_flips)
    ]
    return create_local_dataframe(spark, rows, "half int, syndrome int, flips int")


def _build_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group distinct fingerprints by ``half`` and ``bits`` into bounded ``members`` arrays."""
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    halves = distinct.withColumn("half", F.explode(F.lit([0, 1])))
    halves = halves.withColumn("bits", _extract_code_bits("fingerprint"))
    hot_keys = halves.groupBy("half", "bits").count().where(F.col("count") > block_size)
    n_blocks = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    return (
        salted_join(halves, hot_keys, ["half", "bits"], ["fingerprint"], "left")
        .groupBy("half", "bits", F.pmod(F.xxhash64("fingerprint"), n_blocks))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .select("half", "bits", "members", _syndrome(F.col("bits")).alias("syndrome"))
        .withColumn(
            "home", F.expr("bits ^ shiftrightunsigned(shiftleft(1, syndrome), 1)")
        )
    )


def _candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return each block pair (``visitors``, ``residents``) that may contain a match, once."""
    flip_table = F.broadcast(
        _build_anchor_flip_table(blocks.sparkSession, max_distance)
    )
    # This side is heavily replicated, so drop columns derivable from the fingerprints and anchor.
    probe_side = (
        blocks.join(flip_table, ["half", "syndrome"])
        .where("bits ^ flips >= home")
        .selectExpr("2L * (bits ^ flips) + half AS anchor", "members AS visitors")
    )
    build_side = blocks.selectExpr(
        "2L * home + half AS anchor", "half", "home", "members AS residents"
    )
    probe_bits = _extract_code_bits("visitors[0]")
    threshold = F.lit(_half_thresholds(max_distance))[F.col("half")]
    codewords_differ = (
        F.bit_count(probe_bits.bitwiseXOR(F.col("home"))) > COVERING_RADIUS
    )
    match_condition = f"v != r AND bit_count(v ^ r) <= {max_distance}"
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .where(
            F.bit_count(probe_bits.bitwiseXOR(_extract_code_bits("residents[0]")))
            <= threshold
        )
        .where(codewords_differ | F.expr("visitors[0] <= residents[0]"))
        .where(
            f"size(visitors) * size(residents) > {_MAX_LOCAL_COMPARISONS} "
            f"OR exists(visitors, v -> exists(residents, r -> {match_condition}))"
        )
        .select("visitors", "residents")
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare block pairs and emit only the edges needed to preserve connectivity."""
    for batch in batches:
        left_sizes, right_sizes = (
            pc.list_value_length(side).to_numpy() for side in batch.columns
        )
        for chunk in chunk_slices(left_sizes * right_sizes, _COMPARISON_BATCH_SIZE):
            left_values, right_values = (
                side[chunk].flatten().to_numpy() for side in batch.columns
            )
            pair_idx, _ = ragged_range(left_sizes[chunk])
            left_idx, offset = ragged_range(right_sizes[chunk][pair_idx])
            right_starts = np.cumsum(right_sizes[chunk]) - right_sizes[chunk]
            left = left_values[left_idx]
            right = right_values[right_starts[pair_idx][left_idx] + offset]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield star_edges(left[is_match], right[is_match])


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the component ``root`` of each ``fingerprint`` within ``max_distance`` bits of another.

    Fingerprints are deduplicated first. Skewed anchors are compared in pairs of blocks, and those
    comparisons are distributed across all tasks.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7 bits")
    block_pairs = _candidate_block_pairs(
        materialize(_build_blocks(fingerprints, block_size)), max_distance
    )
    repartitioned = block_pairs.repartition(
        shuffle_partitions(fingerprints), "visitors", "residents"
    )
    edges = repartitioned.mapInArrow(
        partial(_find_edges, max_distance=max_distance), EDGE_SCHEMA
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns, per row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id),
    ``leads`` (whether this is the component's first document) and the ``ROW_KEY``.

    Null and empty texts have fingerprint 0 and are matched normally. Null ids sort last, so
    ``component_id`` is null only if every id in the component is. Duplicate rows get identical
    results. Texts may have any length, other columns are ignored, and empty input returns an empty
    result.
    """
    fingerprints = materialize(simhash_fingerprints(docs, shingle_words))
    roots = fingerprint_components(fingerprints, max_distance)
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], ROW_KEY, "left")
    members = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = members.groupBy("root").agg(
        F.min(F.struct(*ROW_KEY, "doc_id")).alias("leader")
    )
    return salted_join(members, representatives, ["root"], ROW_KEY).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "id_key = leader.id_key AND text_key = leader.text_key AS leads",
        *ROW_KEY,
    )
