"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = bytes([*range(0x09, 0x0E), 0x20])
SPACE = 0x20

# Bytes of text a task processes at a time. Larger documents are processed whole.
SLICE_BYTES = 2**20

_NGRAM_BATCH_SIZE = 2**16
_ROLLING_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def build_translation_table(
    separators: bytes = WHITESPACE, lower_case: bool = False
) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices whose ``sizes`` sum to about ``limit``, exceeding it by at most one element."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def text_chunk_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return slices that split ``texts`` into chunks of about ``limit`` bytes."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def sliced(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches with about ``limit`` bytes of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], limit)
    )


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``j < counts[i]``, in order, as two arrays."""
    outer = np.repeat(np.arange(len(counts)), counts)
    return outer, np.arange(len(outer)) - (np.cumsum(counts) - counts)[outer]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial rolling hash of ``hashes[i : i + size]`` for each index i."""
    n_windows = max(len(hashes) - size + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _ROLLING_BASE, np.uint64))
    inverses = np.cumprod(np.full(n_windows, pow(_ROLLING_BASE, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return _mix64((prefix_sums[size:] - prefix_sums[:n_windows]) * inverses)


class Words:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    ``data`` stores every word followed by one space, so an n-gram is a contiguous slice. Word i
    starts at byte ``starts[i]``. Text t has ``counts[t]`` words, starting at index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        raw = np.frombuffer(b" ".join([*encoded, b""]).translate(table), np.uint8)
        in_word = raw != SPACE
        ends_word = ~in_word & np.roll(in_word, 1)
        packed = raw[in_word | ends_word]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.data = packed.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1])
        self.first = np.searchsorted(np.flatnonzero(ends_word), text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def sizes(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word from two 8-byte loads, or with XXH3 if over 16 bytes."""
        starts, sizes = self.starts[:-1], self.sizes()
        u64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        mask = _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        head = u64_view[starts] & mask
        tail = u64_view[starts + np.maximum(sizes - 8, 0)] & mask
        hashes = _mix64(_mix64(head + sizes.astype(np.uint64) * _ROLLING_BASE) ^ tail)
        long_word_idx = np.flatnonzero(sizes > 16)
        hashes[long_word_idx] = self.digests(
            long_word_idx, 1, xxhash.xxh3_64_digest
        ).view(np.uint64)
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and position of every ``size``-word window within a text."""
        return ragged_range(np.maximum(self.counts - size + 1, 0))

    def runs(self, word_idx: np.ndarray, size: np.ndarray | int) -> list[bytes]:
        """Return the space-joined n-grams of ``size`` words (at least 1) starting at ``word_idx``."""
        data = self.data
        starts = self.starts[word_idx]
        ends = self.starts[word_idx + size] - 1
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def digests(
        self,
        word_idx: np.ndarray,
        size: np.ndarray | int,
        hash_fn: Callable[[bytes, int], bytes],
        seed: int = 0,
    ) -> np.ndarray:
        """Hash the n-grams returned by ``runs`` and concatenate the digests into one byte array."""
        sizes = np.broadcast_to(size, word_idx.shape)
        buffer = bytearray()
        for offset in range(0, len(word_idx), _NGRAM_BATCH_SIZE):
            chunk = slice(offset, offset + _NGRAM_BATCH_SIZE)
            buffer += b"".join(
                [
                    hash_fn(ngram, seed)
                    for ngram in self.runs(word_idx[chunk], sizes[chunk])
                ]
            )
        return np.frombuffer(buffer, np.uint8)
