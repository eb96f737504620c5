"""Spark runtime helpers for shared storage, checkpointing, caching and concurrent actions."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_LOG = logging.getLogger(__name__)
_SETUP_LOCK = threading.Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="wearcast-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session, whose
    executors share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            shared_dir = _get_local_temp_dir().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/wearcast/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    job_dir = (
        str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, job_name)
    )
    _LOG.info("%s writes to %s", job_name, job_dir)
    return job_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context; lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_min_parallelism(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` before CPU-heavy work if its input has too few partitions.

    Pass the underlying scan as ``source_df`` if ``df`` is not a plain scan. Large inputs already
    have at least ``defaultParallelism`` partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if n_partitions < parallelism else df


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Arrow embeds them in the plan, so no task loads them."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table([pa.array(column) for column in columns], names=struct_type.names)
    return spark.createDataFrame(table, struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
