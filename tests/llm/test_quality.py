"""Test the quality ranker's accuracy on held-out text."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_low_quality_text, generate_prose
from tests.support import frame
from wearcast.llm.quality import classify_quality, fit_on_labels, fit_on_preferences
from wearcast.llm.text_measures import METRIC_NAMES, compute_text_metrics
from wearcast.runtime import create_local_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"


def _is_high_quality(doc_id: int) -> bool:
    return doc_id % 5 > 0


def _create_corpus(spark, ids):
    rows = [
        (
            n,
            (
                generate_prose(n, 40 + n % 200)
                if _is_high_quality(n)
                else generate_low_quality_text(n)
            ),
        )
        for n in ids
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [
        *((n, int(_is_high_quality(n))) for n in range(600)),
        (1, None),
        (None, 0),
        (10**9, 0),
    ]
    return fit_on_labels(
        _create_corpus(spark, [*range(600), 3]),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        400,
    )


def test_classifies_held_out_documents_accurately(spark, ranker):
    rows = frame(classify_quality(_create_corpus(spark, range(1000, 1500)), ranker))
    assert (rows.accepted == rows.doc_id.map(_is_high_quality)).mean() >= 0.99
    assert (
        rows.score.between(0, 1).all() and (rows.accepted == (rows.score >= 0.3)).all()
    )
    assert rows.sort_values("strength").score.is_monotonic_increasing


def test_accepts_all_documents_in_clean_corpus(spark, ranker):
    clean_docs = _create_corpus(spark, filter(_is_high_quality, range(1000, 1200)))
    assert frame(classify_quality(clean_docs, ranker)).accepted.all()


@pytest.mark.parametrize("share", [0.0, 0.37, 1.0])
def test_rejects_requested_fraction_at_exact_quantile(spark, ranker, share):
    rows = frame(
        classify_quality(_create_corpus(spark, range(1000, 1200)), ranker, share)
    )
    n_rejected = round(200 * share)
    expected = [False] * n_rejected + [True] * (200 - n_rejected)
    assert rows.sort_values("strength").accepted.tolist() == expected


def test_scores_all_edge_cases_and_keeps_ties_at_threshold(odd_docs, odd_rows, ranker):
    rows = frame(classify_quality(odd_docs, ranker, 0.5))
    assert len(rows) == len(odd_rows) and rows.score.between(0, 1).all()
    assert rows.score[rows.doc_id.between(600, 602)].nunique() == 1
    assert set(rows.score[rows.doc_id.between(100, 399)]) == {0.3}


def test_learns_ranking_from_pairwise_preferences(spark):
    lengths = [20 + 3 * n for n in range(120)]
    docs = documents(
        spark, [(n, generate_prose(n, length)) for n, length in enumerate(lengths)]
    )
    preferences = [(a, b) for a in range(0, 120, 2) for b in range(0, a, 14)] + [
        (None, 1),
        (0, 999),
    ]
    model = fit_on_preferences(
        docs, create_local_dataframe(spark, preferences, "winner bigint, loser bigint")
    )
    held_out = frame(classify_quality(docs.where("doc_id % 2 = 1"), model, 0.5))
    assert np.corrcoef(held_out.doc_id, held_out.strength.rank())[0, 1] > 0.9


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, labels):
    docs = _create_corpus(spark, range(20))
    rows = frame(
        classify_quality(
            docs,
            fit_on_labels(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)),
        )
    )
    assert rows.accepted.all() and rows.score.nunique() == 1


def test_text_metrics_match_hand_computed_values():
    empty_metrics, metrics = (
        dict(zip(METRIC_NAMES, row))
        for row in compute_text_metrics(pa.array(["", "Go go GO! é go"]))
    )
    assert set(empty_metrics.values()) == {0}
    assert (metrics["upper_case"], metrics["non_ascii"], metrics["spaces"]) == (
        3 / 15,
        2 / 15,
        4 / 15,
    )
    assert (metrics["distinct_words"], metrics["commonest_word"]) == (3 / 5, 3 / 5)


def test_empty_input_returns_no_rows(no_docs, ranker):
    assert classify_quality(no_docs, ranker).isEmpty()
