"""Test exact deduplication against a reference implementation that groups by full text."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    ascii_lower,
    count_rows_by_value,
    documents,
    generate_prose,
)
from wearcast.llm.exact_dedup import exact_duplicates, polynomial_fingerprints

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def _expected_duplicates(rows) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )
    return expected


def test_duplicate_groups_match_reference_on_edge_cases(odd_docs, odd_rows):
    assert count_rows_by_value(
        exact_duplicates(odd_docs), *COLUMNS
    ) == _expected_duplicates(odd_rows)


def test_fingerprint_is_independent_of_chunk_size(spark):
    docs = documents(
        spark, [(1, generate_prose(1, 300, "cc")), (2, "Ab"), (3, "bA"), (4, "")]
    )
    unchunked, *chunked = (
        dict(
            count_rows_by_value(
                polynomial_fingerprints(docs, size), "doc_id", "fingerprint"
            ).keys()
        )
        for size in (2**16, 1, 7)
    )
    assert chunked == [unchunked, unchunked] and len(set(unchunked.values())) == 4


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    texts = [
        "same start, end A",
        "same start, end B",
        "Same START, end a",
        "other one, end A!",
    ]
    rows = list(enumerate(texts * 2))
    result = exact_duplicates(documents(spark, rows), chunk_bytes=4, moduli=[1])
    assert count_rows_by_value(result, *COLUMNS) == _expected_duplicates(rows)


def test_empty_input_returns_no_rows(no_docs):
    assert exact_duplicates(no_docs).isEmpty()


def test_rejects_chunk_size_that_would_overflow(no_docs):
    with pytest.raises(ValueError, match="chunk_bytes"):
        exact_duplicates(no_docs, chunk_bytes=2**25)
