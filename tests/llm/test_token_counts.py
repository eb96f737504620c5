"""Test incremental token counts against a full re-encoding of the edited text."""

from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_preserved,
    count_rows_by_value,
    documents,
    generate_prose,
)
from tests.support import physical_plan
from wearcast.llm import token_counts
from wearcast.llm.token_counts import (
    PRE_TOKEN,
    apply_edits,
    attach_edits,
    count_tokens,
    load_vocabulary,
)
from wearcast.llm.token_tree import Segmenter, TokenTree
from wearcast.runtime import create_local_dataframe

EDIT_LOG_SCHEMA = "doc_id bigint, step int, start int, end int, inserted string"

# Fragments that affect pre-token boundaries when concatenated.
FRAGMENTS = [
    *" \n\t\r 　\x1c\x85'.1é語😀",
    "  ",
    "s",
    "ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
EDITS = st.lists(st.tuples(st.integers(0, 80), st.integers(0, 12), TEXTS), max_size=6)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@settings(deadline=None, max_examples=500)
@given(TEXTS, EDITS, st.integers(1, 9))
def test_tree_counts_stay_exact_after_arbitrary_edits(
    vocabulary, text, edits, segment_chars
):
    segmenter = Segmenter(vocabulary.value.count, segment_chars)
    tree = TokenTree.of(segmenter(text))
    for start, n_deleted, inserted in edits:
        start, end = min(start, len(text)), min(start + n_deleted, len(text))
        tree.edit(text, start, end, inserted, segmenter)
        text = text[:start] + inserted + text[end:]
    assert (tree.chars[1], tree.n_tokens) == (len(text), vocabulary.value.count(text))
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_whitespace_runs_of_any_length_match_standard_tokenization(vocabulary):
    ranks = vocabulary.value.ranks
    reference_encoding = tiktoken.Encoding(
        "usual", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    for length in (1, 2, 255, 256, 257, 258, 512, 513):
        for text in ("\n" * length, "\n" * length + "the", " " * length + "the"):
            assert vocabulary.value.count(text) == len(
                reference_encoding.encode_ordinary(text)
            )
    assert vocabulary.value.count(" " * 1_200_000 + "the") == 1_200_000


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    odd_docs, odd_rows, vocabulary
):
    counts_df = count_tokens(odd_docs, vocabulary)
    expected = Counter(
        (doc_id, vocabulary.value.count(text or "")) for doc_id, text in odd_rows
    )
    assert count_rows_by_value(counts_df, "doc_id", "n_tokens") == expected
    assert vocabulary.value.count(
        "Hello world"
    ) == 2 and "Exchange" not in physical_plan(counts_df)


def test_edit_log_updates_stored_trees_incrementally(spark, vocabulary, tmp_path):
    long_text = generate_prose(1, 50_000)
    docs = documents(
        spark,
        [(1, long_text), (2, "one two"), (3, None), (4, "as is"), (None, "no id")],
    )
    count_tokens(docs, vocabulary).write.parquet(str(tmp_path / "counted"))
    edit_log = [
        (1, 0, 100_000, 100_050, " a correction "),
        (2, 2, 0, 4, None),
        (2, 1, 99, None, " three"),
        (2, 3, None, 5, "skipped"),
        (3, 0, -5, 2, "new"),
        (9, 0, 0, 0, "no document"),
    ]
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    edited_df = apply_edits(
        attach_edits(
            stored_df, create_local_dataframe(spark, edit_log, EDIT_LOG_SCHEMA)
        ),
        vocabulary,
    )
    rows = {row.doc_id: row for row in edited_df.collect()}
    assert rows[1].text == long_text[:100_000] + " a correction " + long_text[100_050:]
    assert [rows[n].text for n in (2, 3, 4, None)] == [
        "two three",
        "new",
        "as is",
        "no id",
    ]
    assert all(
        row.n_tokens == vocabulary.value.count(row.text) for row in rows.values()
    )
    assert rows[1].n_encoded < 1000 and rows[4].n_encoded == 0
    assert_columns_preserved(edited_df)


def test_rebuilds_stale_tree(spark, vocabulary):
    counts_df = count_tokens(documents(spark, [(1, "short")]), vocabulary)
    changed_df = counts_df.withColumn("text", F.lit("a b c d"))
    stale_df = attach_edits(
        changed_df, create_local_dataframe(spark, [], EDIT_LOG_SCHEMA)
    )
    assert count_rows_by_value(
        apply_edits(stale_df, vocabulary), "n_tokens", "n_encoded"
    ) == {(4, 7): 1}


def test_empty_input_returns_no_rows(spark, no_docs, vocabulary):
    with_edits_df = attach_edits(
        count_tokens(no_docs, vocabulary),
        create_local_dataframe(spark, [], EDIT_LOG_SCHEMA),
    )
    assert apply_edits(with_edits_df, vocabulary).isEmpty()


def test_rejects_rank_file_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_VOCABULARY_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100 bytes"):
        load_vocabulary(spark)
