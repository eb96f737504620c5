"""Test the reports on the sample corpus using reference SQL or accuracy on held-out documents."""

import zlib

import pytest

from tests.support import assert_same_rows, frame, run_sql, source
from wearcast.llm import queries, queries_sql


def _assign_folds(ids, n_folds: int):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "decontamination"])
def test_report_matches_reference_sql(spark, medium_data, name):
    expected = run_sql(medium_data, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, medium_data), expected)


def test_predicts_quality_of_held_out_documents(spark, medium_data):
    rows = frame(queries.quality_scores(spark, medium_data))
    assert (rows.held_out == (_assign_folds(rows.doc_id, 5) == 0)).all()
    assert (rows.predicted == (rows.score >= 0.3)).all()
    held_out = rows[rows.held_out].merge(source(medium_data, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, medium_data, tmp_path):
    labels = source(medium_data, "labels")
    labels.loc[_assign_folds(labels.doc_id, 5) == 0, "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    source(medium_data, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline, retrained = (
        queries.quality_ranker(spark, data_dir) for data_dir in (medium_data, tmp_path)
    )
    assert baseline.weights.tolist() == retrained.weights.tolist()


def test_predicts_language_of_held_out_documents(spark, medium_data):
    rows = frame(queries.language_id(spark, medium_data)).merge(
        source(medium_data, "documents")
    )
    assert (rows.held_out == (_assign_folds(rows.doc_id, 4) == 2)).all()
    held_out = rows[rows.held_out]
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() > 0.95


def test_identical_texts_share_fingerprint_and_component(spark, medium_data):
    rows = frame(queries.simhash_dedup(spark, medium_data)).merge(
        source(medium_data, "documents")
    )
    assert rows.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (rows.groupby("text")[["fingerprint", "component_id"]].nunique() == 1).all(
        axis=None
    )
    assert (
        rows.component_id == rows.groupby("component_id").doc_id.transform("min")
    ).all()


def test_shards_are_balanced_and_checksums_match(spark, medium_data):
    rows = frame(queries.sharding(spark, medium_data)).merge(
        source(medium_data, "documents")
    )
    assert (
        rows.text_crc32 == rows.text.map(lambda text: zlib.crc32(text.encode()))
    ).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert (sizes - sizes.mean()).abs().max() <= rows["size"].max()


@pytest.mark.parametrize("name", ["source_mix", "line_dedup"])
def test_report_has_one_row_per_document(spark, medium_data, name):
    rows = frame(getattr(queries, name)(spark, medium_data))
    assert sorted(rows.doc_id) == sorted(source(medium_data, "documents").doc_id)
