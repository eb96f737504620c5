"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the labels and benchmark tables. All stages but the last preserve the input
columns, regardless of their names. Every stage treats null text as an empty string, never truncates
text, processes rows with null IDs like any other, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.llm.decontamination import benchmark_overlap
from wearcast.llm.documents import (
    select_one_row_per_key,
    passthrough_struct,
    read_corpus_table,
    exclude_rows,
)
from wearcast.llm.mixing import capped_weights, mix_sources
from wearcast.llm.quality import classify_quality
from wearcast.llm.queries import quality_ranker
from wearcast.llm.sharding import assign_shards, stored_order, write_shards
from wearcast.llm.simhash import near_duplicates
from wearcast.runtime import resolve_output_dir, ensure_min_parallelism
from wearcast.sources.outputs import read_parquet_like


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality threshold, keeping all ties at the threshold."""
    quality_df = classify_quality(
        ensure_min_parallelism(docs), quality_ranker(spark, sf_dir)
    )
    return exclude_rows(docs, quality_df.where("NOT accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest ID in each group of near duplicates.

    Null IDs sort last. Duplicate rows form one group, as do all texts without words.
    """
    return select_one_row_per_key(
        docs, near_duplicates(ensure_min_parallelism(docs)).where("leads")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, including their duplicates."""
    overlap_df = benchmark_overlap(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return exclude_rows(docs, overlap_df.where("contaminated"))


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to the mean source size and return the rows in mix order.

    Smaller sources keep all their rows. Rows with a null source are treated as a single source.
    Duplicate rows each take a separate position in the mix.
    """
    packed_df = docs.select("doc_id", "source", passthrough_struct(docs))
    mixed_df = mix_sources(packed_df, capped_weights(docs)).where("selected")
    return mixed_df.orderBy("position").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the stored mix, in order, into shards as equal in bytes as row boundaries allow.

    Adds or replaces ``size``, ``shard`` and ``slot``. Duplicate rows get distinct slots.
    Input that is not a stored table has no order to preserve and is shuffled.
    """
    # A nonzero tolerance would make shard boundaries depend on the file layout of the stored mix.
    return assign_shards(docs, tolerance=0, order=stored_order(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", level_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sharded result.

    Each stage's output is written to a new table in ``output_dir`` (default: the shared directory)
    and read back by the next stage, so losing an executor recomputes at most part of one stage.
    The final table has one directory per shard.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        if stage is shard:
            write_shards(stage_df, f"{output_root}/{name}")
        else:
            stage_df.write.parquet(f"{output_root}/{name}")
        docs = read_parquet_like(stage_df, f"{output_root}/{name}")
    return docs
