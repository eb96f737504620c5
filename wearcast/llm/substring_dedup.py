"""Substring deduplication: remove repeated passages using fixed-size anchor blocks.

1. Index. Split each document into non-overlapping blocks of half a window, so that every window
   contains one complete block, its anchor.
2. Probe. Look up a block-length rolling hash at every word of the corpus. A block matches if it
   also occurs at another position; a window with an unmatched anchor cannot be a duplicate.
3. Extend. Extend each matched block to a full window, for every left/right split of the remaining
   words. Merge overlapping windows that also occur elsewhere into maximal duplicate spans.

Windows are grouped by a digest of their bytes rather than compared pairwise, so a passage found in
a third of all documents costs no more per occurrence than one that occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.documents import ROW_KEY, keyed_texts, shuffle_partitions
from wearcast.llm.lone_keys import PACK_SCHEMA, unique_key_positions, pack
from wearcast.llm.words import Words, build_translation_table, rolling_hashes, sliced
from wearcast.runtime import materialize

WINDOW_WORDS = 35

# The bucket count scales with the corpus to keep bucket size and collision probability bounded.
TEXT_BYTES_PER_BUCKET = 2**25
_TEXT_BYTES_PER_PACK = 2**22

# Key widths in 32-bit integers. Block keys are shorter because a collision there only costs time.
_BLOCK_KEY_WIDTH = 2
_WINDOW_KEY_WIDTH = 3

_ALPHABET = build_translation_table()
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint>>, kept_text string"
)


def _block_words(window: int) -> int:
    return (window + 1) // 2


def _row_keys(batch: pa.RecordBatch, doc_idx: np.ndarray) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in ROW_KEY])[doc_idx]


def _position_mask(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words listed in each document's ``positions``."""
    mask = np.zeros(len(words), bool)
    offsets = np.repeat(
        words.first[:-1], pc.list_value_length(positions).fill_null(0).to_numpy()
    )
    mask[offsets + positions.flatten().to_numpy()] = True
    return mask


def _block_probes(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit a uniqueness probe per block, plus the unaligned rolling hashes to match against."""
    block_size = _block_words(window)
    for batch in sliced(batches, _TEXT_BYTES_PER_PACK):
        words = Words(batch["text"], _ALPHABET)
        doc_idx, position = words.windows(block_size)
        if len(doc_idx):
            hashes = rolling_hashes(words.hashes(), block_size)[
                words.first[doc_idx] + position
            ]
            keys = hashes.view(np.uint32).reshape(-1, _BLOCK_KEY_WIDTH)
            blocks = np.flatnonzero(position % block_size == 0)
            yield pack(
                keys,
                blocks,
                _row_keys(batch, doc_idx[blocks]),
                position[blocks],
                n_buckets,
            )


def _candidate_windows(
    words: Words, unique_blocks: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and position of windows not anchored in ``unique_blocks``."""
    doc_idx, position = words.windows(window)
    anchor = position + -position % _block_words(window)
    is_candidate = ~_position_mask(words, unique_blocks)[words.first[doc_idx] + anchor]
    return doc_idx[is_candidate], position[is_candidate]


def _window_probes(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit a uniqueness probe for every window anchored on a matched block."""
    for batch in sliced(batches, _TEXT_BYTES_PER_PACK):
        words = Words(batch["text"], _ALPHABET)
        doc_idx, position = _candidate_windows(words, batch["missed_blocks"], window)
        if len(doc_idx):
            digests = words.digests(
                words.first[doc_idx] + position, window, xxhash.xxh3_128_digest
            )
            keys = (
                digests.view(np.uint32)
                .reshape(len(doc_idx), -1)[:, :_WINDOW_KEY_WIDTH]
                .copy()
            )
            yield pack(
                keys,
                np.arange(len(keys)),
                _row_keys(batch, doc_idx),
                position,
                n_buckets,
            )


def _merge_windows(
    doc_idx: np.ndarray, position: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted windows into maximal spans; return their document indices, starts and ends."""
    is_start = (np.diff(doc_idx, prepend=-1) > 0) | (
        np.diff(position, prepend=0) > window
    )
    return (
        doc_idx[is_start],
        position[is_start],
        position[np.roll(is_start, -1)] + window,
    )


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = Words(batch["text"], _ALPHABET)
        doc_idx, position = _candidate_windows(words, batch["missed_blocks"], window)
        is_duplicate = ~_position_mask(words, batch["dead_ends"])[
            words.first[doc_idx] + position
        ]
        doc_idx, start, end = _merge_windows(
            doc_idx[is_duplicate], position[is_duplicate], window
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        byte_spans = words.starts[
            words.first[doc_idx, None] + np.column_stack([start, end])
        ]
        doc_offsets = words.starts[words.first]
        deduped_texts = []
        for row in range(len(batch)):
            bounds = [
                doc_offsets[row],
                *byte_spans[span_offsets[row] : span_offsets[row + 1]].flat,
                doc_offsets[row + 1],
            ]
            deduped_texts.append(
                b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))[
                    :-1
                ]
            )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(doc_idx, end - start, len(batch)).astype(
                    np.int64
                ),
                "repeats": pa.ListArray.from_arrays(span_offsets, spans),
                "kept_text": pa.array(deduped_texts, pa.string()),
            }
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those within one document. Returns, per row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats``
    (maximal removed spans as zero-based, end-exclusive word offsets) and ``kept_text`` (the
    remaining words, space-joined). The false positive probability per candidate window is below
    1e-12; there are no false negatives.

    Null and empty texts have no words. Duplicate rows count as repeated text, and null ids pass
    through. Texts may have any length, other columns are ignored, and empty input returns an empty
    result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = keyed_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(shuffle_partitions(docs), n_bytes // TEXT_BYTES_PER_BUCKET + 1)
    probe_kwargs = {"window": window, "n_buckets": n_buckets}

    block_probes = texts.mapInArrow(partial(_block_probes, **probe_kwargs), PACK_SCHEMA)
    unique_blocks = materialize(
        unique_key_positions(block_probes, _BLOCK_KEY_WIDTH, n_buckets, "missed_blocks")
    )
    with_blocks = texts.join(unique_blocks.hint("merge"), ROW_KEY, "left")
    window_probes = with_blocks.mapInArrow(
        partial(_window_probes, **probe_kwargs), PACK_SCHEMA
    )
    unique_windows = unique_key_positions(
        window_probes, _WINDOW_KEY_WIDTH, n_buckets, "dead_ends"
    )
    with_windows = with_blocks.join(unique_windows.hint("merge"), ROW_KEY, "left")
    return with_windows.mapInArrow(
        partial(_remove_repeats, window=window), _RESULT_SCHEMA
    )
