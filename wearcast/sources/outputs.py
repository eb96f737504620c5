"""Read and write job outputs (Parquet tables and small JSON files) on any Hadoop file system."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.functions.common import column_named
from wearcast.runtime import run_concurrently, new_shared_path


class MissingArtifactError(RuntimeError):
    """Raised when an artifact from an upstream job is missing or incomplete."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingArtifactError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingArtifactError(f"{description} not found at {path}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory accessible to all executors and delete it on exit."""
    folder = new_shared_path(spark, "scratch")
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write metadata to a single pretty-printed JSON file."""
    _write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def mark_json_incomplete(spark: SparkSession, path: str) -> None:
    """Truncate a JSON file to mark it as incomplete until ``write_json`` rewrites it.

    Call this before overwriting the outputs the file describes, so that a job that fails midway
    cannot leave a mix of old and new files that appears complete.
    """
    _write_text(spark, path, "")


def read_bytes(
    spark: SparkSession, path: str, description: str, limit: int = 2**31 - 1
) -> bytes:
    """Read up to ``limit`` bytes from the start of a small file."""
    require_path(spark, path, description)
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    try:
        return json.loads(read_bytes(spark, path, "saved document"))
    except ValueError as error:
        raise MissingArtifactError(f"{path} is only half written") from error


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back to avoid recomputation downstream."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_parquet_like(df, path)


def write_partitions(
    partitions: Mapping[str, DataFrame], path: str, column: str
) -> DataFrame:
    """Like ``write_table``, but for vector data already split into partitions by ``column``.

    Spark sorts rows in a partitioned write, which spills to disk on large tables. Writing each
    partition directly to its own directory avoids the sort. Vectors have too many distinct values
    for Parquet dictionary encoding, so they are compressed with Zstandard.
    """
    empty_df = next(iter(partitions.values())).limit(0).withColumn(column, F.lit(""))
    # The truncated table is incomplete, so only the partition writes emit a _SUCCESS marker.
    writer = empty_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite", column)
    write_tasks = (
        partial(df.write.parquet, f"{path}/{column}={value}", compression="zstd")
        for value, df in partitions.items()
    )
    run_concurrently(empty_df.sparkSession, write_tasks)
    return read_parquet_like(empty_df, path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    paths = [escape_glob(path)] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def read_required_parquet(
    spark: SparkSession, path: str, description: str
) -> DataFrame:
    """Read a Parquet table written by an upstream job, raising if ``path`` does not exist."""
    require_path(spark, path, description)
    return spark.read.parquet(escape_glob(path))


def read_parquet_like(template_df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``template_df``."""
    stored_df = read_parquet_or_empty(
        template_df.sparkSession, path, template_df.schema
    )
    return stored_df.select(*map(column_named, template_df.columns))
