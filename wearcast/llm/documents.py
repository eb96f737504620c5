"""Helpers for reading corpus tables and joining results back to their source rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions.common import column_named
from wearcast.sources.outputs import read_required_parquet
from wearcast.sources.tables import table_path

# Non-null composite join key. Two rows share it only if they have the same id and the same text.
ROW_KEY = ["id_key", "text_key"]
ROW_KEY_SCHEMA = "id_key bigint, text_key bigint"

_NULL_ID_KEY = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with all its stored columns."""
    return read_required_parquet(spark, table_path(data_dir, name), f"the table {name}")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def passthrough_struct(docs: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``row`` struct to avoid name collisions."""
    return F.struct(*map(column_named, docs.drop(*excluded_cols).columns)).alias("row")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns of a document. Null ids sort last."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_KEY)).alias("id_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY``, ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        *row_key(), F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``ROW_KEY`` is in ``excluded_keys``, keeping all columns."""
    keyed_docs = docs.select(passthrough_struct(docs), *row_key())
    return keyed_docs.join(excluded_keys.select(ROW_KEY), ROW_KEY, "left_anti").select(
        "row.*"
    )


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``ROW_KEY`` in ``selected_keys``."""
    keyed_docs = docs.select(passthrough_struct(docs), *row_key())
    dedup_window = Window.partitionBy(ROW_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        keyed_docs.join(selected_keys.select(ROW_KEY), ROW_KEY, "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
        .select("row.*")
    )
