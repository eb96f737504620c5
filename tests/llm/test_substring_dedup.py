"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    count_rows_by_value,
    documents,
    positions_to_spans,
    split_words,
)
from wearcast.llm import lone_keys
from wearcast.llm.lone_keys import pack
from wearcast.llm.substring_dedup import remove_repeated_passages

COLUMNS = ("doc_id", "n_words", "n_removed", "repeats", "kept_text")


def _expected_substring_dedup(rows, window_size: int = 35) -> Counter:
    def sliding_windows(words: list[str]) -> list[str]:
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in sliding_windows(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, window in enumerate(sliding_windows(words)):
            if counts[window] > 1:
                removed_positions.update(range(i, i + window_size))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            positions_to_spans(removed_positions),
            kept_text,
        ] += 1
    return expected


def _unique_words(prefix: str, n: int) -> list[str]:
    return [f"{prefix}-{i}" for i in range(n)]


@pytest.mark.parametrize("per_relay", [lone_keys.BUCKETS_PER_RELAY, 3])
def test_removes_exactly_the_repeated_windows_from_edge_case_rows(
    odd_docs, odd_rows, monkeypatch, per_relay
):
    monkeypatch.setattr(lone_keys, "BUCKETS_PER_RELAY", per_relay)
    assert count_rows_by_value(
        remove_repeated_passages(odd_docs), *COLUMNS
    ) == _expected_substring_dedup(odd_rows)


def test_detects_full_windows_at_any_offset_and_ignores_shorter_repeats(spark):
    rows = []
    for length in (34, 35, 36):
        for offsets in (
            (first, second) for first in range(19) for second in range(0, 19, 6)
        ):
            for offset in offsets:
                passage = _unique_words(f"{length}:{offsets[0]}:{offsets[1]}", length)
                padding = _unique_words(str(len(rows)), offset + len(rows) % 3)
                rows.append(
                    (
                        len(rows),
                        " ".join([*padding[:offset], *passage, *padding[offset:]]),
                    )
                )
    actual = count_rows_by_value(
        remove_repeated_passages(documents(spark, rows)), *COLUMNS
    )
    assert actual == _expected_substring_dedup(rows)
    assert {row[2] for row in actual} == {0, 35, 36}


@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_removes_dense_overlapping_repeats_with_custom_window_sizes(spark, window):
    rng = random.Random(window)
    vocabulary = _unique_words("w", max(2, 900 // 30 ** (window - 1)))
    rows = [(n, " ".join(rng.choices(vocabulary, k=n))) for n in range(40)]
    result = remove_repeated_passages(documents(spark, rows), window)
    assert count_rows_by_value(result, *COLUMNS) == _expected_substring_dedup(
        rows, window
    )


def test_hot_key_is_shuffled_once_per_slice():
    keys = np.full((10_000, 2), 7, np.uint32)
    indices = np.arange(10_000)
    (packed_row,) = pack(
        keys, indices, np.zeros((10_000, 2), np.int64), indices, 5
    ).to_pylist()
    assert (packed_row["asked"], len(packed_row["witnesses"])) == (b"", 4)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
