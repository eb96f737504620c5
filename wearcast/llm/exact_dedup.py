"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of ``byte[i] * base ** i`` modulo a prime. A chunk starting at byte
n therefore contributes its own hash times ``base ** n``, so the chunks of a large document can be
hashed in separate tasks and summed. Fingerprints only identify candidate groups: every member is
compared with its group's representative (``leader``), one pair of chunks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, keyed_texts
from wearcast.llm.skew import explode_salts, salted_join, assign_salt, salt_count
from wearcast.runtime import materialize

CHUNK_BYTES = 2**16
# Primes below 2 ** 31, so summing the terms of a chunk of up to 16 MiB cannot overflow 64 bits.
MODULI = (2_147_483_647, 2_147_483_629)
MAX_CHUNK_BYTES = 2**24

_BASE = 1_000_000_007
_GROUP_KEY = ["n_bytes", "fingerprint", "variant"]


def _chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per byte ``chunk`` with its ``offset``, at least one per text."""
    offsets = F.expr(f"sequence(0, greatest(length(body) - 1, 0), {chunk_bytes})")
    return (
        texts.withColumn("body", F.col("text").cast("binary"))
        .withColumn("offset", F.explode(offsets))
        .withColumn("chunk", F.expr(f"substring(body, offset + 1, {chunk_bytes})"))
        .drop("text", "body")
    )


def _modular_powers(modulus: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.concatenate(
            [powers, powers * pow(_BASE, len(powers), modulus) % modulus]
        )
    return powers


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, moduli: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk with ``terms``: its hash times ``base ** offset`` under each modulus."""
    powers = np.stack([_modular_powers(modulus, chunk_bytes) for modulus in moduli])

    def compute_terms(chunk: pa.Scalar, offset: int) -> list[int]:
        data = np.frombuffer(chunk.as_py().lower(), np.uint8)
        hashes = (powers[:, : len(data)] @ data).tolist()
        return [
            h * pow(_BASE, offset, prime) % prime for h, prime in zip(hashes, moduli)
        ]

    for batch in batches:
        terms = list(map(compute_terms, batch["chunk"], batch["offset"].to_pylist()))
        yield batch.drop_columns("chunk").append_column(
            "terms", pa.array(terms, pa.list_(pa.int64()))
        )


def polynomial_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[int] = MODULI
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, row count (``repeats``) and ``fingerprint`` per ``ROW_KEY``.

    The fingerprint has one residue per modulus and does not depend on ``chunk_bytes``.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {MAX_CHUNK_BYTES}")
    texts = keyed_texts(docs).withColumn("n_bytes", F.octet_length("text"))
    is_long = F.col("n_bytes") > chunk_bytes
    long_doc_chunks = _chunks(texts.where(is_long), chunk_bytes).repartition(
        *ROW_KEY, "offset"
    )
    doc_cols = [*ROW_KEY, "doc_id", "n_bytes"]
    residues = (F.sum(F.col("terms")[i]) % modulus for i, modulus in enumerate(moduli))
    return (
        _chunks(texts.where(~is_long), chunk_bytes)
        .unionByName(long_doc_chunks)
        .mapInArrow(
            partial(_hash_chunks, chunk_bytes=chunk_bytes, moduli=moduli),
            f"{ROW_KEY_SCHEMA}, doc_id bigint, n_bytes int, offset int, terms array<bigint>",
        )
        .repartition(*ROW_KEY)
        .groupBy(*doc_cols, "offset", "terms")
        .count()
        .groupBy(doc_cols)
        .agg(F.max("count").alias("repeats"), F.array(*residues).alias("fingerprint"))
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    groups = members.groupBy(_GROUP_KEY).agg(
        F.max(F.struct("doc_id", *ROW_KEY)).alias("leader"),
        F.sum("repeats").alias("group_size"),
    )
    is_leader = F.expr("id_key = leader.id_key AND text_key = leader.text_key")
    return salted_join(members, groups, _GROUP_KEY, ROW_KEY).withColumn(
        "leads", is_leader
    )


def _find_mismatched_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["chunk"], batch["leader_chunk"])
        is_mismatch = [
            member.as_py().lower() != leader.as_py().lower() for member, leader in pairs
        ]
        yield batch.select(ROW_KEY).filter(pa.array(is_mismatch, pa.bool_()))


def _find_hash_collisions(
    docs: DataFrame, members: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the ``ROW_KEY`` of each member that differs from its representative in any chunk."""
    candidates = members.where("group_size > repeats").drop("doc_id")
    chunks = _chunks(keyed_texts(docs).join(candidates, ROW_KEY), chunk_bytes)
    join_keys = [*_GROUP_KEY, "offset"]
    n_salts = salt_count("group_size")
    member_chunks = chunks.where("NOT leads").withColumn(
        "salt", assign_salt(n_salts, ROW_KEY)
    )
    leader_chunks = chunks.where("leads").select(
        *join_keys,
        F.col("chunk").alias("leader_chunk"),
        explode_salts(n_salts).alias("salt"),
    )
    return (
        member_chunks.join(leader_chunks.hint("merge"), [*join_keys, "salt"])
        .where("chunk != leader_chunk")
        .select(*ROW_KEY, "chunk", "leader_chunk")
        .mapInArrow(_find_mismatched_chunks, ROW_KEY_SCHEMA)
        .distinct()
    )


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[int] = MODULI
) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, keeping the largest id per group.

    Returns, per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``ROW_KEY``.
    Members that share a fingerprint with their representative but differ in text are moved to a
    new group and compared again, so hash collisions cost time but never change the result.

    Null texts are treated as empty. Duplicate rows all count towards ``group_size``, and exactly
    one row per group is kept. Null ids rank below all others. Texts may have any length, other
    columns are ignored, and empty input produces an empty result.
    """
    fingerprints = polynomial_fingerprints(docs, chunk_bytes, moduli)
    members = materialize(fingerprints.withColumn("variant", F.lit(0)))
    for variant in count():
        grouped = materialize(_with_representatives(members))
        unverified = grouped.where(F.col("variant") == variant)
        collisions = materialize(_find_hash_collisions(docs, unverified, chunk_bytes))
        if collisions.isEmpty():
            break
        members = materialize(
            members.join(
                collisions.withColumn("moved_to", F.lit(variant + 1)), ROW_KEY, "left"
            )
            .withColumn("variant", F.coalesce("moved_to", "variant"))
            .drop("moved_to")
        )
    return grouped.withColumn(
        "repeat", F.expr("explode(sequence(1, repeats))")
    ).selectExpr(
        "doc_id",
        "leader.doc_id AS keep_id",
        "group_size",
        "leads AND repeat = 1 AS kept",
        *ROW_KEY,
    )
