"""Read and write the prepared data passed from preparation jobs to training jobs.

A prepared data directory contains the preprocessor, the ``processed`` table (partitioned by split)
and the ``training_sets`` table (partitioned by strategy). ``metadata.json`` is written last and
serves as the completion marker.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    DROPPED_COLUMNS,
    ENGINEERED_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    READING_ID,
    TARGET,
)
from wearcast.operators import resampling
from wearcast.operators.preprocess import Preprocessor, with_features
from wearcast.operators.splitting import SPLITS, ClassCounts, set_sizes
from wearcast.runtime import run_concurrently, create_local_dataframe, union_all
from wearcast.sources.outputs import (
    mark_json_incomplete,
    read_json,
    read_required_parquet,
    write_json,
    write_partitions,
)
from wearcast.sources.tables import read_holdout, read_readings

PROCESSED_TABLE = "processed"
TRAINING_SETS_TABLE = "training_sets"


class PreparedData(NamedTuple):
    """Training inputs loaded from a prepared data directory."""

    preprocessor: Preprocessor
    train: DataFrame
    test: DataFrame
    original_counts: ClassCounts

    @classmethod
    def load(cls, spark: SparkSession, folder: str, strategy: str) -> PreparedData:
        """Load the preprocessor, the training set for ``strategy`` and the unresampled test set."""
        metadata = read_json(spark, f"{folder}/metadata.json")
        if not metadata["n_test"]:
            raise ValueError(f"the prepared data in {folder} has no test rows")
        train_path = f"{folder}/{TRAINING_SETS_TABLE}/strategy={strategy}"
        return cls(
            Preprocessor.load(spark, folder),
            read_required_parquet(spark, train_path, f"the {strategy} training set"),
            read_required_parquet(
                spark, f"{folder}/{PROCESSED_TABLE}/split=test", "the test set"
            ),
            ClassCounts(*(metadata["class_balance"][label] for label in "01")),
        )


def feature_frame(readings: DataFrame) -> DataFrame:
    """Return only the ID, the 13 features and the label, so no other column can reach a model."""
    return with_features(readings).select(READING_ID, *ALL_FEATURES, LABEL)


def history_and_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and holdout features, with ``split`` set to train and test respectively."""
    tables = zip(
        SPLITS, (read_readings(spark, data_dir), read_holdout(spark, data_dir))
    )
    return union_all(
        feature_frame(df).withColumn("split", F.lit(split)) for split, df in tables
    )


def only(df: DataFrame, split: str) -> DataFrame:
    """Filter ``df`` to the given split."""
    return df.where(F.col("split") == split)


def write_processed(features: DataFrame, folder: str) -> DataFrame:
    """Fit on the train split, then save the preprocessor and both splits' feature vectors."""
    preprocessor = Preprocessor.fit(only(features, "train"))
    preprocessor.save(features.sparkSession, folder)
    vectors = preprocessor.transform(features).drop(*ALL_FEATURES)
    splits = {split: only(vectors, split).drop("split") for split in SPLITS}
    return write_partitions(splits, f"{folder}/{PROCESSED_TABLE}", "split").select(
        *vectors.columns
    )


def write_training_sets(
    vectors: DataFrame, folder: str, strategies: tuple[str, ...], seed: int
) -> DataFrame:
    """Write one resampled training set per strategy and return the written data."""
    actions = [
        partial(resampling.rebalance, vectors, strategy, seed)
        for strategy in strategies
    ]
    training_sets = dict(
        zip(strategies, run_concurrently(vectors.sparkSession, actions))
    )
    return write_partitions(
        training_sets, f"{folder}/{TRAINING_SETS_TABLE}", "strategy"
    )


def write_metadata(split_df: DataFrame, folder: str) -> DataFrame:
    """Write the split counts and feature lists to ``metadata.json`` and return the counts."""
    spark = split_df.sparkSession
    counts_df = set_sizes(split_df, "split", SPLITS)
    counts_by_split = {row.split: row for row in counts_df.collect()}
    train_counts = counts_by_split["train"]
    metadata = {
        "numeric_features": NUMERIC_FEATURES,
        "categorical_features": CATEGORICAL_FEATURES,
        "all_features": ALL_FEATURES,
        "engineered_features": ENGINEERED_FEATURES,
        "target": TARGET,
        "n_train": train_counts.n_readings,
        "n_test": counts_by_split["test"].n_readings,
        "class_balance": {"0": train_counts.n_healthy, "1": train_counts.n_failing},
        "dropped_columns": DROPPED_COLUMNS,
    }
    write_json(spark, f"{folder}/metadata.json", metadata)
    return create_local_dataframe(
        spark, counts_by_split.values(), counts_df.schema.toDDL()
    )


def write_prepared(
    features: DataFrame, folder: str, strategies: tuple[str, ...], seed: int
) -> DataFrame:
    """Write a prepared data directory from already split features and return the processed rows."""
    mark_json_incomplete(features.sparkSession, f"{folder}/metadata.json")
    processed_df = write_processed(features, folder)
    write_training_sets(only(processed_df, "train"), folder, strategies, seed)
    write_metadata(processed_df, folder)
    return processed_df
