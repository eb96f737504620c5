"""Test benchmark overlap against a brute-force n-gram lookup, using synthetic benchmark items."""

import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    ascii_lower,
    count_rows_by_value,
    documents,
    generate_prose,
    positions_to_spans,
)
from wearcast.llm import decontamination
from wearcast.llm.decontamination import benchmark_overlap

COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")
QUESTION = " ".join(f"q{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (10, generate_prose(1, 60)),
    (9, generate_prose(1, 60)[:200].upper()),
    (9, generate_prose(1, 60)[:200]),
    (2, generate_prose(3, 70)[100:300]),
    (3, "One!"),
    (4, "again, again"),
    (5, "İ-ß"),
    (6, None),
    (7, " ... "),
    (None, generate_prose(4, 13)),
]


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def _expected_overlap(rows, items) -> Counter:
    ngram_index = defaultdict(set)
    expected = Counter()
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words = _tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, ids - {None}))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        item_ids = tuple(sorted(matched_ids))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            positions_to_spans(hit_positions),
            item_ids,
            contaminated,
        ] += 1
    return expected


def _create_benchmark_df(spark, items):
    return documents(spark, items, "item_id bigint, text string")


def test_overlap_matches_reference_on_edge_cases(spark, odd_docs, odd_rows):
    expected = _expected_overlap(odd_rows, BENCHMARK_ITEMS)
    assert (
        count_rows_by_value(
            benchmark_overlap(odd_docs, _create_benchmark_df(spark, BENCHMARK_ITEMS)),
            *COLUMNS,
        )
        == expected
    )
    assert {row[4] for row in expected} == {
        (),
        ("10", "9"),
        ("2",),
        ("3",),
        ("4",),
        ("5",),
    }


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 1])
def test_thresholds_hold_despite_filter_false_positives(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    words = QUESTION.split()
    texts = [
        words[:12],
        words[7:],
        words[:13][::-1],
        [*words[:6], "x", *words[7:19]],
        [*words[:13], *["x"] * 247],
        [*["x"] * 248, *words[:13]],
        [*words[:13], *words[3:17], "x", *words],
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    items = [(1, QUESTION), (2, generate_prose(9, 2000))]
    actual = count_rows_by_value(
        benchmark_overlap(documents(spark, rows), _create_benchmark_df(spark, items)),
        *COLUMNS,
    )
    assert actual == _expected_overlap(rows, items)
    assert sorted(row[0] for row in actual if row[-1]) == [1, 4, 6]


def test_handles_empty_benchmark_and_empty_corpus(spark, no_docs):
    rows = [(1, QUESTION)]
    overlap_df = benchmark_overlap(
        documents(spark, rows), _create_benchmark_df(spark, [])
    )
    assert count_rows_by_value(overlap_df, *COLUMNS) == _expected_overlap(rows, [])
    assert benchmark_overlap(
        no_docs, _create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
