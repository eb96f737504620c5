"""Reports that run each operator on a data directory's ``documents``, with one row per document.

Reports contain digests instead of full texts, so they stay small and can be compared between runs.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.decontamination import benchmark_overlap
from wearcast.llm.documents import (
    ROW_KEY,
    in_fold,
    keyed_texts,
    read_corpus_table,
    text_or_empty,
)
from wearcast.llm.exact_dedup import exact_duplicates
from wearcast.llm.language import fit_language_model, identify_language
from wearcast.llm.line_dedup import remove_repeated_lines
from wearcast.llm.mixing import capped_weights, mix_sources
from wearcast.llm.quality import Ranker, classify_quality, fit_on_labels
from wearcast.llm.sharding import assign_shards
from wearcast.llm.simhash import near_duplicates
from wearcast.llm.substring_dedup import remove_repeated_passages
from wearcast.runtime import ensure_min_parallelism

# The number of folds, and the fold whose labels are held out for model evaluation.
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Equivalent to using ``translate``, but many times faster."""

    @F.arrow_udf("string")
    def lower_udf(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return lower_udf(text)


def quality_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Fit a ranker on the quality labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return fit_on_labels(_read_documents(spark, data_dir), labels)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, the retained member, and a text digest."""
    docs = _read_documents(spark, data_dir)
    digest = F.sha2(_ascii_lower("text"), 256).alias("text_sha256")
    digests = (
        keyed_texts(docs).select(*ROW_KEY, digest).repartition(*ROW_KEY).distinct()
    )
    return exact_duplicates(docs).join(digests, ROW_KEY).drop(*ROW_KEY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and prediction, and whether its label was held out."""
    ranker = quality_ranker(spark, data_dir)
    return classify_quality(
        ensure_min_parallelism(_read_documents(spark, data_dir)), ranker
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
        "strength",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words removed as duplicate passages, and a digest of the kept text."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("repeats").cast("bigint").alias("n_repeats"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = fit_language_model(docs.where(~held_out))
    predictions = identify_language(ensure_min_parallelism(docs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    return near_duplicates(
        ensure_min_parallelism(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in a mix that caps every source at the mean source size."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, capped_weights(docs))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark text, and a digest of the matched item ids."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return benchmark_overlap(_read_documents(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, with shards balanced by size in bytes."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's lines removed as duplicate chunks, and a digest of the kept text."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_chunks_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
