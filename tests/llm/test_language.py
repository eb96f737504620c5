"""Test the byte network's gradients and its language identification accuracy on held-out text."""

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    count_rows_by_value,
    documents,
    generate_prose,
)
from tests.support import frame, physical_plan
from wearcast.llm.byte_network import ByteNetwork, init_network
from wearcast.llm.language import fit_language_model, identify_language

SCHEMA = "doc_id bigint, text string, lang string"


def _create_corpus(spark, ids, *extra_rows):
    languages = [*SYLLABLES, *["aa"] * 17]
    rows = [
        (n, generate_prose(n, 5 + n % 90, languages[n % 20]), languages[n % 20])
        for n in ids
    ]
    return documents(spark, [*rows, *extra_rows], SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "xx"),
        (-2, "12 34", "yy"),
        (-3, "word", None),
        (None, "word", "zz"),
    ]
    return fit_language_model(
        _create_corpus(spark, range(1000), *invalid_rows), max_docs=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(*(values.astype(float) for values in init_network(3, rng)))
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    classes = np.arange(6) % 3

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -perturbed.log_probabilities(windows)[np.arange(6), classes].mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        delta *= network.filters != 0 if name == "filters" else 1
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    predictions_df = identify_language(_create_corpus(spark, range(2000, 2600)), model)
    rows = frame(predictions_df.select("lang", "lang_pred", "score"))
    assert model.languages == ["aa", "bb", "cc"]
    assert (rows.lang == rows.lang_pred).groupby(rows.lang).mean().min() > 0.95
    assert rows.score.between(1 / 3, 1).all()


def test_prediction_is_based_on_letters_across_full_text(spark, model):
    texts = [
        generate_prose(1, 300) + generate_prose(2, 3000, "bb"),
        "0123 " * 5000 + generate_prose(3, 30, "cc"),
        "€ 1 → 2 😀",
    ]
    predictions_df = identify_language(documents(spark, enumerate(texts)), model)
    assert dict(count_rows_by_value(predictions_df, "doc_id", "lang_pred").keys()) == {
        0: "bb",
        1: "cc",
        2: "und",
    }


def test_classifies_edge_cases_without_shuffle(odd_docs, odd_rows, model):
    predictions_df = identify_language(odd_docs, model)
    rows = frame(predictions_df.select("doc_id", "lang_pred", "score"))
    assert len(rows) == len(odd_rows) and "Exchange" not in physical_plan(
        predictions_df
    )
    assert sorted(rows.doc_id[rows.lang_pred == "und"]) == [600, 601, 602, 603]
    assert (
        (rows.score == 0) == (rows.lang_pred == "und")
    ).all() and rows.score.max() <= 1
    assert_columns_preserved(predictions_df, "score")


def test_handles_empty_training_set_and_empty_input(spark, no_docs, model):
    predictions_df = identify_language(
        documents(spark, [(1, "word")]), fit_language_model(no_docs)
    )
    assert count_rows_by_value(predictions_df, "lang_pred", "score") == {
        ("und", 0.0): 1
    }
    assert identify_language(no_docs, model).isEmpty()
