"""Jobs that turn raw readings into training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.columns import ALL_FEATURES, LABEL, READING_ID
from wearcast.functions.randomness import DEFAULT_SEED
from wearcast.operators import leakage, resampling
from wearcast.operators.neighbours import nearest_neighbours
from wearcast.operators.preprocess import Preprocessor, impute
from wearcast.operators.rates import failure_rates
from wearcast.operators.resampling import STRATEGIES
from wearcast.operators.splitting import (
    N_FOLDS,
    TEST_SHARE,
    fold_number,
    set_sizes,
    with_split,
)
from wearcast.plans.prepared import (
    feature_frame,
    history_and_holdout,
    only,
    write_metadata,
    write_prepared,
    write_processed,
    write_training_sets,
)
from wearcast.runtime import run_concurrently, resolve_output_dir
from wearcast.sources.outputs import write_table, write_tables
from wearcast.sources.tables import read_readings


def _history_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on all historical readings and return their feature vectors."""
    features = engineer_features(spark, data_dir)
    return (
        Preprocessor.fit(features)
        .transform(features)
        .select(READING_ID, LABEL, "features")
    )


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    strategies: tuple[str, ...] = STRATEGIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the history, assign folds, preprocess, resample and write the training data.

    Returns each reading's label, split, fold (train rows only) and feature vector. Test rows are
    excluded from fitting and resampling. A rerun overwrites the outputs.
    """
    job_dir = resolve_output_dir(spark, output_dir, "prepare_training_data")
    readings = read_readings(spark, data_dir)
    features = with_split(feature_frame(readings), test_share, seed)
    fold = F.when(
        F.col("split") == "train", fold_number(only(features, "train"), seed=seed)
    )
    leakage_tables = {
        "leakage_crosstab": leakage.crosstab(readings, "failure_type"),
        "leakage_rule_checks": leakage.rule_checks(readings),
    }
    processed_df, _ = run_concurrently(
        spark,
        [
            lambda: write_prepared(
                features.withColumn("fold", fold), job_dir, strategies, seed
            ),
            lambda: write_tables(job_dir, leakage_tables),
        ],
    )
    return processed_df


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add engineered features and drop identifying or leaky columns, except the reading ID."""
    return feature_frame(read_readings(spark, data_dir))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random train/test split, stratified by label."""
    return with_split(
        read_readings(spark, data_dir).select(READING_ID, LABEL), test_share, seed
    )


def split_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Make the split, count both sides and record them in ``metadata.json``."""
    split_df = stratified_split(spark, data_dir, test_share=test_share, seed=seed)
    return write_metadata(
        split_df, resolve_output_dir(spark, output_dir, "split_report")
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the imputation and scaling parameters of each model input."""
    preprocessor = Preprocessor.fit(engineer_features(spark, data_dir))
    preprocessor.save(spark, resolve_output_dir(spark, output_dir, "fit_preprocessor"))
    return preprocessor.to_table(spark)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the history and holdout using statistics from the history only."""
    features = history_and_holdout(spark, data_dir)
    return impute(features, only(features, "train")).select(
        "split", READING_ID, *ALL_FEATURES
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode machine type and mode; categories unseen in the history encode as zeros."""
    features = history_and_holdout(spark, data_dir)
    encoder = Preprocessor.fit_categories(only(features, "train"))
    return features.select(
        "split",
        READING_ID,
        encoder.flags("machine_type").alias("type_flags"),
        encoder.flags("operating_mode").alias("mode_flags"),
    )


def preprocess_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the history only, then write feature vectors for the history and holdout."""
    job_dir = resolve_output_dir(spark, output_dir, "preprocess_features")
    processed_df = write_processed(history_and_holdout(spark, data_dir), job_dir)
    return processed_df.select("split", READING_ID, LABEL, "features")


def _assign_folds(
    spark: SparkSession, data_dir: str, n_folds: int, seed: int
) -> DataFrame:
    labels_df = read_readings(spark, data_dir).select(READING_ID, LABEL)
    return labels_df.withColumn("fold", fold_number(labels_df, n_folds, seed))


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each reading to a fold, stratified by label, and write the assignments."""
    job_dir = resolve_output_dir(spark, output_dir, "stratified_folds")
    return write_table(
        _assign_folds(spark, data_dir, n_folds, seed), f"{job_dir}/folds"
    )


def fold_report(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the folds and count the readings and failures in each."""
    return failure_rates(_assign_folds(spark, data_dir, n_folds, seed), "fold")


def resampling_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample the history with each strategy, write the results and return their row counts."""
    job_dir = resolve_output_dir(spark, output_dir, "resampling_report")
    resampled_df = write_training_sets(
        _history_vectors(spark, data_dir), job_dir, STRATEGIES, seed
    )
    return set_sizes(resampled_df, "strategy", STRATEGIES, "n_rows")


def random_oversample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes by randomly duplicating minority-class rows."""
    df = resampling.oversample(
        read_readings(spark, data_dir).select(READING_ID, LABEL), seed
    )
    return df.select(READING_ID, LABEL, F.isnotnull("draw").alias("is_copy"))


def random_undersample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes by keeping a random sample of the majority class."""
    return resampling.undersample(
        read_readings(spark, data_dir).select(READING_ID, LABEL), seed
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes with SMOTE, using exact nearest neighbours within the minority class."""
    df = resampling.smote(_history_vectors(spark, data_dir), seed=seed)
    is_synthetic = F.isnotnull("draw").alias("is_synthetic")
    return df.select(READING_ID, LABEL, is_synthetic, "neighbour_id", "gap", "features")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each reading by inverse class frequency to balance the classes without resampling."""
    return resampling.with_class_weights(
        read_readings(spark, data_dir).select(READING_ID, LABEL)
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class reading's five exact nearest neighbours within that class."""
    return nearest_neighbours(
        resampling.minority_rows(_history_vectors(spark, data_dir))
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours in the minority class, at a bounded cost per row."""
    minority_df = resampling.minority_rows(_history_vectors(spark, data_dir))
    return nearest_neighbours(minority_df, exact=False)
