"""Test deduplication of line chunks against a line-by-line reference implementation."""

from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import count_rows_by_value, documents
from wearcast.llm import line_dedup
from wearcast.llm.line_dedup import remove_repeated_lines

COLUMNS = ("doc_id", "n_lines", "n_removed", "removed", "kept_text")
SHARED_LINES = [f"shared line {number}" for number in range(40)]


def _hash(text: str, rotation: int = 0) -> int:
    bits = xxhash.xxh64_intdigest(text.encode(), 42)
    bits = (bits << rotation | bits >> (64 - rotation)) % 2**64
    return bits - 2**64 * (bits >> 63)


def _chunks(text: str, min_lines: int) -> list[tuple[int, tuple[str, ...]]]:
    lines, chunks, start = text.split("\n"), [], 0
    for i, line in enumerate(lines):
        rolling_hash = _hash(line) ^ (_hash(lines[i - 1], 1) if i else 0)
        if (rolling_hash % 3 == 0 and i + 1 - start >= min_lines) or i == len(
            lines
        ) - 1:
            if chunks and i + 1 - start < min_lines:
                start, _ = chunks.pop()
            chunks.append((start, tuple(lines[start : i + 1])))
            start = i + 1
    return chunks


def _expected_line_dedup(rows, keep_first: bool = True, min_lines: int = 2) -> Counter:
    rows = [(doc_id, text or "") for doc_id, text in rows]
    occurrences = defaultdict(list)
    expected = Counter()

    def sort_key(doc_id: int | None, text: str, start: int) -> tuple:
        return doc_id is None, doc_id or 0, text_hashes[text], start

    text_hashes = {text: _hash(text) for _, text in rows}
    for doc_id, text in rows:
        for start, lines in _chunks(text, min_lines):
            occurrences[lines].append(sort_key(doc_id, text, start))
    for doc_id, text in rows:
        kept_lines, removed_chunks = [], []
        for start, lines in _chunks(text, min_lines):
            is_first = keep_first and sort_key(doc_id, text, start) == min(
                occurrences[lines]
            )
            if len(occurrences[lines]) < 2 or is_first:
                kept_lines += lines
            else:
                removed_chunks.append((start, len(lines)))
        n_removed = sum(n for _, n in removed_chunks)
        expected[
            doc_id,
            len(kept_lines) + n_removed,
            n_removed,
            tuple(removed_chunks),
            "\n".join(kept_lines),
        ] += 1
    return expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_chunk_removal_matches_reference_on_edge_cases(odd_docs, odd_rows, keep_first):
    result = remove_repeated_lines(odd_docs, keep_first=keep_first)
    assert count_rows_by_value(result, *COLUMNS) == _expected_line_dedup(
        odd_rows, keep_first
    )


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_removes_all_lines_from_later_exact_duplicates(spark, min_lines):
    texts = ["\n".join(f"line {i} of text {n}" for i in range(n)) for n in range(40)]
    rows = list(enumerate(texts * 2))
    result = count_rows_by_value(
        remove_repeated_lines(documents(spark, rows), min_lines=min_lines), *COLUMNS
    )
    assert [kept_text for *_, kept_text in sorted(result)] == texts + [""] * len(texts)
    assert result == _expected_line_dedup(rows, min_lines=min_lines)


def test_removes_duplicate_passage_at_any_line_offset(spark):
    rows = [
        (n, "\n".join([*(f"own {n} {i}" for i in range(n)), *SHARED_LINES]))
        for n in range(12)
    ]
    first, *rest = (
        remove_repeated_lines(documents(spark, rows)).sort("doc_id").collect()
    )
    assert first.kept_text == rows[0][1]
    assert all(
        row.n_removed >= 30 and row.kept_text.count("own") == row.doc_id for row in rest
    )


def test_resolves_chunk_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda: F.col("n_lines"))
    texts = [
        "\n".join(SHARED_LINES),
        "\r\n".join(SHARED_LINES),
        "\n".join(SHARED_LINES * 2),
        "\n" * 9,
    ]
    rows = list(enumerate(texts))
    assert count_rows_by_value(
        remove_repeated_lines(documents(spark, rows)), *COLUMNS
    ) == _expected_line_dedup(rows)


def test_deduplicates_lines_within_large_document(spark):
    rows = [(1, "\n".join([str(number) for number in range(150_000)] * 2))]
    (row,) = remove_repeated_lines(documents(spark, rows)).drop("removed").collect()
    assert row.n_lines == 300_000 and 125_000 < row.n_removed < 150_000
    assert row.kept_text.startswith(rows[0][1][: len(rows[0][1]) // 2])


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).isEmpty()
