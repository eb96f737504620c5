"""Test gradient-boosted trees trained on packed feature bins."""

from dataclasses import replace

import pytest

from tests.support import (
    FAST_TRAINING_SETTINGS,
    assert_same_rows,
    f1_score,
    frame,
    make_circle_dataset,
)
from wearcast.models import boosting, spark_ml
from wearcast.models.classifier import Classifier
from wearcast.operators.importance import Scorer


@pytest.fixture(scope="module")
def train(spark):
    return make_circle_dataset(spark, 2000)


def test_large_datasets_use_binned_boosting(spark, monkeypatch, tmp_path):
    monkeypatch.delattr(spark_ml, "GBTClassifier")
    train = make_circle_dataset(spark, 100_000)
    classifier = Classifier.fit("gradient_boosting", train, FAST_TRAINING_SETTINGS)
    scores = frame(classifier.score(train.rows))
    assert len(classifier.model.nodes["roots"]) == 4
    assert f1_score(scores.label, scores.probability) > 0.9
    classifier.save(spark, tmp_path)
    reloaded_scores = frame(Classifier.load(spark, tmp_path).score(train.rows))
    assert reloaded_scores.probability.equals(scores.probability)


def test_trees_are_independent_of_partitioning_and_lineage_length(train, monkeypatch):
    settings = replace(FAST_TRAINING_SETTINGS, boosting_depth=2)
    expected, _ = boosting.fit_binned_boosting(train, settings)
    for name, value in {
        "TASK_ROWS": 1000,
        "MAX_COLLECTED_TASKS": 1,
        "LINEAGE_TREES": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    actual, _ = boosting.fit_binned_boosting(train, settings)
    assert actual.nodes == expected.nodes


def test_score_swaps_matches_base_scorer(train):
    model, _ = boosting.fit_binned_boosting(
        train, replace(FAST_TRAINING_SETTINGS, boosting_trees=2)
    )
    pairs_df = train.rows.selectExpr("*", "array(0.25D, -1D, 1D, 1D) AS donor")
    results = (model.score_swaps(pairs_df), Scorer.score_swaps(model, pairs_df))
    assert_same_rows(
        *(df.select("reading_id", "slot", "probability") for df in results)
    )
