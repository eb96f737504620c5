"""Find the short keys that occur exactly once across a large corpus.

There is about one key per word, so keys are shuffled in packs: one row per text slice and hash
bucket. Query keys (``asked``) are sent with their document's row key (``owners``). All other keys,
including query keys already duplicated within their slice, are deduplicated and sent without
metadata as reference keys (``witnesses``). A key that occurs in every document therefore reaches
its bucket once per slice, and the results contain only unique keys, so they have no hot keys.

Each slice is split into at most a few thousand packs to avoid tiny packs. With more buckets than
that, an intermediate shuffle stage (a relay) merges the packs of many slices and repartitions them
into their final buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, shuffle_partitions

BUCKETS_PER_RELAY = 2048
PACK_SCHEMA = (
    "bucket int, asked binary, owners binary, positions binary, witnesses binary"
)

_ANSWER_SCHEMA = f"{ROW_KEY_SCHEMA}, position_list array<int>"


def _as_binary(keys: np.ndarray) -> pa.Array:
    """View each row of a contiguous matrix as one fixed-size binary value."""
    binary_type = pa.binary(keys.shape[1] * keys.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(keys), [None, pa.py_buffer(keys.reshape(-1))]
    )


def _serialize_by_bucket(
    buckets: np.ndarray, used_buckets: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Serialize each column into one binary value per bucket in ``used_buckets``."""
    order = np.argsort(buckets, kind="stable")
    boundaries = np.searchsorted(buckets[order], used_buckets[1:])
    return [
        pa.array(
            [part.tobytes() for part in np.split(column[order], boundaries)],
            pa.binary(),
        )
        for column in columns
    ]


def _pack(
    keys: np.ndarray,
    query_idx: np.ndarray,
    row_keys: np.ndarray,
    positions: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    codes = _as_binary(keys).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    is_unique = counts[codes[query_idx]] == 1
    query_idx = query_idx[is_unique]
    row_keys = row_keys[is_unique]
    positions = positions[is_unique].astype(np.int32)
    distinct_idx = np.empty(len(counts), np.int64)
    distinct_idx[codes] = np.arange(len(codes))
    reference_idx = np.delete(distinct_idx, codes[query_idx])
    buckets = (keys[:, 0] % n_buckets).astype(np.min_scalar_type(n_buckets))
    used_buckets = np.sort(pc.unique(buckets).to_numpy())
    columns = [
        pa.array(used_buckets, pa.int32()),
        *_serialize_by_bucket(
            buckets[query_idx], used_buckets, keys[query_idx, 1:], row_keys, positions
        ),
        *_serialize_by_bucket(
            buckets[reference_idx], used_buckets, keys[reference_idx, 1:]
        ),
    ]
    return pa.record_batch(
        columns, ["bucket", "asked", "owners", "positions", "witnesses"]
    )


def pack(
    keys: np.ndarray,
    query_idx: np.ndarray,
    row_keys: np.ndarray,
    positions: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack the keys of one text slice into one row per bucket.

    ``keys`` has one row of 32-bit integers per key. The first selects the bucket; the rest identify
    the key within it. ``query_idx`` lists the rows to check, and ``row_keys`` their ``ROW_KEY``.
    """
    if n_buckets <= BUCKETS_PER_RELAY:
        return _pack(keys, query_idx, row_keys, positions, n_buckets)
    # Each bucket range has as many relays as buckets; a task always picks one by its partition id.
    first_relay = keys[:, 0] % n_buckets // BUCKETS_PER_RELAY * BUCKETS_PER_RELAY
    relay_ids = first_relay + TaskContext.get().partitionId() % BUCKETS_PER_RELAY
    routed_keys = np.column_stack([relay_ids, keys])
    return _pack(
        routed_keys, query_idx, row_keys, positions, n_buckets + BUCKETS_PER_RELAY
    )


def _unpack(packs: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Deserialize packs into query keys, their row keys and positions, and reference keys.

    Query and reference keys have ``width`` integers each.
    """

    def decode(name: str, dtype: type, *shape: int) -> np.ndarray:
        return np.frombuffer(b"".join(packs[name].to_pylist()), dtype).reshape(
            -1, *shape
        )

    query_keys = decode("asked", np.uint32, width)
    reference_keys = decode("witnesses", np.uint32, width)
    return (
        query_keys,
        decode("owners", np.int64, 2),
        decode("positions", np.int32),
        reference_keys,
    )


def unique_key_positions(
    packs: DataFrame, key_width: int, n_buckets: int, name: str
) -> DataFrame:
    """Collect the positions of query keys that occur once into the array ``name`` per ``ROW_KEY``."""

    def repack(bucket_packs: pa.Table) -> pa.Table:
        query_keys, row_keys, positions, reference_keys = _unpack(
            bucket_packs, key_width
        )
        keys = np.vstack([query_keys, reference_keys])
        return pa.table(
            _pack(keys, np.arange(len(query_keys)), row_keys, positions, n_buckets)
        )

    def find_unique_positions(bucket_packs: pa.Table) -> pa.Table:
        query_keys, row_keys, positions, reference_keys = _unpack(
            bucket_packs, key_width - 1
        )
        encoded = _as_binary(query_keys).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hits = (
            pc.index_in(_as_binary(reference_keys), encoded.dictionary)
            .drop_null()
            .to_numpy()
        )
        is_unique = np.bincount(np.concatenate([codes, hits]))[codes] == 1
        unique_rows = pa.table(
            [*row_keys[is_unique].T, positions[is_unique]], [*ROW_KEY, "position"]
        )
        return unique_rows.group_by(ROW_KEY, use_threads=False).aggregate(
            [("position", "list")]
        )

    if n_buckets > BUCKETS_PER_RELAY:
        packs = packs.groupBy("bucket").applyInArrow(repack, PACK_SCHEMA)
    n_partitions = min(n_buckets, shuffle_partitions(packs))
    by_bucket = packs.repartitionById(n_partitions, "bucket").groupBy("bucket")
    results = by_bucket.applyInArrow(find_unique_positions, _ANSWER_SCHEMA)
    return results.groupBy(ROW_KEY).agg(
        F.flatten(F.collect_list("position_list")).alias(name)
    )
