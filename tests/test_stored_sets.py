"""Tests for the storage layout and compression of feature vector tables."""

import pyarrow.parquet as pq

from tests.support import assert_same_rows
from wearcast.plans import prepared


def _get_compression_codecs(folder) -> set[str]:
    footers = (pq.read_metadata(path) for path in folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_training_sets_are_written_per_strategy_and_fully_overwritten_on_rerun(
    spark, tmp_path
):
    columns = (
        "id AS reading_id",
        "int(id < 8) AS label",
        "array(sqrt(id)) AS features",
    )
    vectors_df = spark.range(0, 40, 1, 2).selectExpr(*columns)
    stored_df = prepared.write_training_sets(
        vectors_df, tmp_path, ("baseline", "over_sampling"), seed=1
    )
    row_counts = dict(stored_df.groupBy("strategy").count().collect())
    assert row_counts == {"baseline": 40, "over_sampling": 64}
    assert _get_compression_codecs(tmp_path) == {"ZSTD"}
    committed_partitions = {marker.parent.name for marker in tmp_path.rglob("_SUCCESS")}
    assert committed_partitions == {"strategy=baseline", "strategy=over_sampling"}

    rerun_df = prepared.write_training_sets(vectors_df, tmp_path, ("baseline",), seed=1)
    assert_same_rows(rerun_df.select(*vectors_df.columns), vectors_df)


def test_processed_splits_are_written_separately_and_keep_columns(
    spark, wearing_data, tmp_path
):
    features = prepared.history_and_holdout(spark, wearing_data)
    processed_df = prepared.write_processed(features, tmp_path)
    assert processed_df.columns == ["reading_id", "label", "split", "features"]
    assert dict(processed_df.groupBy("split").count().collect()) == {
        "train": 1200,
        "test": 600,
    }
    assert _get_compression_codecs(tmp_path / "processed") == {"ZSTD"}
