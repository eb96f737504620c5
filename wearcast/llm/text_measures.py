"""Language-agnostic, document-level metrics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from wearcast.llm.words import Words, build_translation_table, rolling_hashes

# Each class yields one metric: its fraction of the text's bytes. Unlisted bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "stops": b".,;:",
    "exclamations": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
METRIC_NAMES = (
    *_BYTE_CLASSES,
    "symbols",
    "log_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "distinct_phrases",
    "commonest_phrase",
)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 4
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
        _N_CLASSES - 1,
    )
    for byte in range(256)
)
_ALPHABET = build_translation_table(lower_case=True)
_HASH_BITS = 40


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    classes = (
        text.translate(_CLASS_OF_BYTE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    counts = np.array(
        [np.bincount(np.frombuffer(c, np.uint8), None, _N_CLASSES) for c in classes]
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _ngram_repetition_ratios(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> list[np.ndarray]:
    """Return each text's distinct n-gram ratio and the relative frequency of its top n-gram."""
    doc_idx, position = words.windows(ngram_size)
    ngram_hashes = rolling_hashes(hashes, ngram_size)[
        words.first[doc_idx] + position
    ] >> (64 - _HASH_BITS)
    keys, counts = np.unique(
        doc_idx << _HASH_BITS | ngram_hashes.astype(np.int64), return_counts=True
    )
    n_ngrams = np.maximum(words.counts - ngram_size + 1, 1)
    max_counts = np.zeros(len(n_ngrams), np.int64)
    np.maximum.at(max_counts, keys >> _HASH_BITS, counts)
    return [
        np.bincount(keys >> _HASH_BITS, minlength=len(n_ngrams)) / n_ngrams,
        max_counts / n_ngrams,
    ]


def compute_text_metrics(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``METRIC_NAMES`` per text. Texts must be non-null; empty ones give zeros."""
    words = Words(texts, _ALPHABET)
    doc_idx = words.windows(1)[0]
    sizes = words.sizes()
    hashes = words.hashes()
    word_length_metrics = [
        np.bincount(doc_idx, weights, len(texts)) / np.maximum(words.counts, 1)
        for weights in (sizes, sizes <= _SHORT_WORD_BYTES, sizes > _LONG_WORD_BYTES)
    ]
    return np.column_stack(
        [
            _byte_class_ratios(texts),
            np.log1p(words.counts),
            *word_length_metrics,
            *_ngram_repetition_ratios(words, hashes, 1),
            *_ngram_repetition_ratios(words, hashes, _PHRASE_WORDS),
        ]
    )
