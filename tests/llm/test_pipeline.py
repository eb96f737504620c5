"""Test the pipeline end to end on a synthetic corpus with one injected defect per stage."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    count_rows_by_value,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from wearcast.llm.documents import passthrough_struct
from wearcast.llm.mixing import capped_weights, mix_sources
from wearcast.runtime import create_local_dataframe

SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_ITEM = generate_prose(9000, 40)
SOURCES = ["web", "web", "web", "books", None]
CLEAN_ROWS = [(n, generate_prose(n, 60 + n % 150), SOURCES[n % 5]) for n in range(300)]
LOW_QUALITY_ROWS = [
    (n, generate_low_quality_text(n), "web") for n in range(1000, 1060)
] + [(1100, None, "web"), (1101, "", None)]
DUPLICATE_ROWS = [
    CLEAN_ROWS[7],
    (2000, CLEAN_ROWS[8][1], "books"),
    (2001, CLEAN_ROWS[9][1].replace("th", "Th", 1), "web"),
]
CONTAMINATED_ROWS = [(3000, f"{generate_prose(3000, 80)} {BENCHMARK_ITEM}", "books")]
EDGE_CASE_ROWS = [
    (None, generate_prose(4000, 100), "books"),
    (3, generate_prose(4001, 100), "books"),
]


def _write_input_tables(spark, folder, rows, items) -> str:
    labels = [
        (doc_id, int(doc_id < 1000)) for doc_id, *_ in rows if doc_id in range(0, 2000)
    ]
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_dataframe(
            spark, items, "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rows = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS
    )
    return _write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(1, BENCHMARK_ITEM)]
    )


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory) -> dict[str, pd.DataFrame]:
    folder = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, data_dir, folder / "out")
    return {
        name: pd.read_parquet(folder / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + EDGE_CASE_ROWS),
        ("near_dedup", CLEAN_ROWS + CONTAMINATED_ROWS + EDGE_CASE_ROWS),
        ("decontamination", CLEAN_ROWS + EDGE_CASE_ROWS),
    ],
)
def test_each_filter_stage_drops_only_its_target_rows(stages, stage, kept):
    rows = stages[stage]
    assert list(rows.columns) == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    expected = [(-1 if doc_id is None else doc_id, text) for doc_id, text, _ in kept]
    assert sorted(zip(rows.doc_id.fillna(-1), rows.text)) == sorted(expected)


def test_downsamples_large_source_and_shards_all_remaining_rows(stages):
    mixed = stages["mixing"]
    sharded = stages["sharding"]
    assert list(mixed.columns) == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
    ]
    counts = mixed.source.fillna("none").value_counts().to_dict()
    assert counts == pytest.approx({"web": 101, "books": 62, "none": 60}, abs=2)
    assert sorted(sharded.text) == sorted(mixed.text) and sharded.shard.nunique() == 24


def test_sharding_preserves_mix_order(spark, stages):
    clean = stages["decontamination"]
    ids = [None if pd.isna(doc_id) else int(doc_id) for doc_id in clean.doc_id]
    sources = [None if pd.isna(source) else source for source in clean.source]
    docs = documents(spark, list(zip(ids, clean.text, sources)), SCHEMA)
    packed_df = docs.select("doc_id", "source", passthrough_struct(docs))
    mixed_df = (
        mix_sources(packed_df, capped_weights(docs))
        .where("selected")
        .orderBy("position")
    )
    sharded = stages["sharding"].astype({"shard": int}).sort_values(["shard", "slot"])
    assert sharded.text.tolist() == [
        row.text for row in mixed_df.select("row.text").collect()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_unfiltered_edge_cases(
    spark, data_dir, odd_docs, name, stage
):
    docs = odd_docs.selectExpr(
        "*", "string(nullif(doc_id % 3, 0)) AS source", "map('tag', doc_id) AS tags"
    )
    result = stage(spark, docs, data_dir)
    input_counts, output_counts = (
        count_rows_by_value(df, "doc_id", "text", "source") for df in (docs, result)
    )
    assert output_counts and output_counts <= input_counts
    assert name == "sharding" or result.dtypes == docs.dtypes
    if name == "quality":
        texts = {text for _, text, _ in output_counts}
        assert output_counts == {
            row: n for row, n in input_counts.items() if row[1] in texts
        }
        assert not texts & {None, ""}
    elif name == "near_dedup":
        ids = [doc_id for doc_id, *_ in output_counts.elements()]
        expected = {100: 1, 101: 0, 600: 1, 601: 0, 602: 0, 608: 1, 609: 0, 700: 2}
        assert {doc_id: ids.count(doc_id) for doc_id in expected} == expected
    elif name == "mixing":
        # The single negative ID creates a fourth source, which lowers the mean to 92.5 rows.
        source_counts = Counter(source for *_, source in output_counts.elements())
        assert source_counts == {"1": 92, "2": 92, None: 92, "-2": 1}
        balanced_docs = docs.where("NOT source <=> '-2'")
        assert (
            stage(spark, balanced_docs, data_dir).count() > 0.95 * input_counts.total()
        )
    else:
        assert output_counts == input_counts


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, _write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
