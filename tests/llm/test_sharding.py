"""Test histogram-sort sharding against the cumulative sum of row sizes in key order."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    count_rows_by_value,
    documents,
    generate_prose,
)
from tests.support import frame, physical_plan
from wearcast.llm.sharding import assign_shards, stored_order, write_shards


def _collect_shard_assignments(sharded_df) -> pd.DataFrame:
    rows = frame(sharded_df.select("doc_id", "text", "size", "shard", "slot"))
    rows = rows.sort_values(["shard", "slot"], ignore_index=True)
    assert (rows.slot == rows.groupby("shard").cumcount()).all()
    return rows


def _assert_balanced(rows: pd.DataFrame, n_shards: int, tolerance: float) -> None:
    """Assert that each shard boundary is within tolerance of its target or at the nearest row boundary."""
    row_offsets = np.append(0, rows["size"].cumsum())
    target_size = row_offsets[-1] / n_shards
    for shard in range(1, n_shards):
        deviation = abs(rows["size"][rows.shard < shard].sum() - shard * target_size)
        assert deviation <= max(
            tolerance * target_size, np.abs(row_offsets - shard * target_size).min()
        )


def test_edge_case_rows_get_unique_slots_and_preserve_columns(odd_docs, odd_rows):
    sharded_df = assign_shards(odd_docs)
    rows = _collect_shard_assignments(sharded_df)
    assert sorted(rows["size"]) == sorted(
        len((text or "").encode()) + 8 for _, text in odd_rows
    )
    assert rows.shard.between(0, 23).all()
    _assert_balanced(rows, 24, 0.002)
    assert_columns_preserved(sharded_df, "size", "shard", "slot")


def test_only_skewed_duplicate_group_is_split_across_shards(spark):
    texts = [
        generate_prose(n // 3, 3 + n // 3 % 40) if n < 4000 else generate_prose(-1, 22)
        for n in range(6000)
    ]
    docs = documents(spark, enumerate(texts))
    rows = _collect_shard_assignments(assign_shards(docs, 10, 0.01))
    _assert_balanced(rows, 10, 0.01)
    shards_per_text = rows.groupby("text").shard.nunique()
    assert list(shards_per_text.index[shards_per_text > 1]) == [texts[-1]]
    assert rows.equals(
        _collect_shard_assignments(assign_shards(docs.repartition(5), 10, 0.01))
    )


@pytest.mark.parametrize("n_shards", [1, 7, 500])
def test_range_partitions_by_unevenly_distributed_custom_key(spark, n_shards):
    ids = [*range(-100, 100), *range(2**40, 2**40 + 100), -(2**63), 2**63 - 1]
    docs = documents(spark, [(doc_id, "x" * (doc_id % 13)) for doc_id in ids])
    rows = _collect_shard_assignments(assign_shards(docs, n_shards, 0.0, ["doc_id"]))
    assert rows.doc_id.tolist() == sorted(ids)
    _assert_balanced(rows, n_shards, 0.0)


def test_plan_has_one_shuffle_and_no_python_udfs(odd_docs):
    plan = physical_plan(assign_shards(odd_docs))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(n, generate_prose(n, 9)) for n in range(500)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for (shard,), n_rows in count_rows_by_value(sharded_df, "shard").items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [slot for f in files for slot in pd.read_parquet(f).slot] == list(
            range(n_rows)
        )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs).isEmpty()


def test_sorted_table_order_and_shards_are_independent_of_file_layout(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', int(id * id % 97)) AS text"
    )
    docs = docs.selectExpr("*", "'taken' AS _metadata", "-doc_id AS place")
    results = []
    for n_files, rows_per_file in ((1, 0), (13, 100)):
        path = str(tmp_path / f"in_{n_files}")
        sorted_df = docs.repartitionByRange(n_files, "place").sortWithinPartitions(
            "place"
        )
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        stored_df = spark.read.parquet(path)
        sharded_df = assign_shards(
            stored_df, tolerance=0, order=stored_order(stored_df)
        )
        results.append(sorted(sharded_df.select("shard", "slot", "doc_id").collect()))
    assert results[0] == results[1]
    assert [row.doc_id for row in results[0]] == list(reversed(range(3000)))
    assert stored_order(docs) is None
