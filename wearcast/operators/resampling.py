"""Resampling and class weighting for imbalanced training data.

Rows added by a strategy get a sequential id in the ``draw`` column, which is null for original
rows. The reading id and ``draw`` form the composite key of a resampled dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.columns import LABEL, READING_ID
from wearcast.functions.randomness import (
    DEFAULT_SEED,
    random_fraction,
    random_index,
    random_key,
)
from wearcast.operators.joins import with_join_hint, lookup_join, vector_width
from wearcast.operators.neighbours import NEIGHBOURS, nearest_neighbours
from wearcast.operators.ordering import with_random_position
from wearcast.operators.splitting import ClassCounts, class_counts, stratified_bucket
from wearcast.runtime import materialize

STRATEGIES = ("baseline", "over_sampling", "smote", "under_sampling")

ROW_ID_COLUMNS = (READING_ID, "draw")

DRAWS_PER_TASK = 5_000_000


def minority_rows(labelled: DataFrame, counts: ClassCounts | None = None) -> DataFrame:
    """Return the rows of the minority class."""
    return labelled.where(F.col(LABEL) == (counts or class_counts(labelled)).minority)


def _with_null_draw(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("draw", F.lit(None).cast("bigint"))


def _generate_draws(labelled: DataFrame, n_draws: int) -> DataFrame:
    spark = labelled.sparkSession
    n_partitions = max(spark.sparkContext.defaultParallelism, n_draws // DRAWS_PER_TASK)
    return spark.range(0, n_draws, 1, n_partitions).toDF("draw")


def _index_minority_rows(
    labelled: DataFrame, counts: ClassCounts, seed: int
) -> DataFrame:
    """Return minority rows with a contiguous ``position``, used as the join key for sampling."""
    sort_key = random_key("minority", seed, READING_ID)
    return with_random_position(minority_rows(labelled, counts), sort_key, min(counts))


def oversample(labelled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append minority rows sampled with replacement until the classes are balanced."""
    counts = class_counts(labelled)
    if not counts.imbalance:
        return _with_null_draw(labelled)
    minority = with_join_hint(
        _index_minority_rows(labelled, counts, seed),
        min(counts),
        vector_width(labelled),
    )
    samples = (
        _generate_draws(labelled, counts.imbalance)
        .withColumn("position", random_index(min(counts), "copy", seed, "draw"))
        .join(minority, "position")
    )
    return _with_null_draw(labelled).unionByName(samples.drop("position"))


def undersample(labelled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep all minority rows and sample exactly as many majority rows without replacement."""
    bucket = stratified_bucket(
        labelled,
        random_key("undersample", seed, READING_ID),
        lambda counts: [[max(counts) - counts.imbalance]] * 2,
    )
    return labelled.where(bucket == 0)


def smote(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    *,
    exact: bool = True,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Append synthetic minority rows until the classes are balanced.

    Implements SMOTE (Chawla et al., 2002). Each synthetic row interpolates by a random ``gap``
    between a sampled reading, whose id it keeps, and ``neighbour_id``, one of that reading's k
    nearest minority neighbours. ``vectors`` must have a reading id, a label and ``features``.
    """
    vectors = vectors.select(READING_ID, LABEL, "features")
    originals = _with_null_draw(vectors).selectExpr(
        "*", "bigint(NULL) AS neighbour_id", "double(NULL) AS gap"
    )
    counts = counts or class_counts(vectors)
    k = min(k, min(counts) - 1)
    if k < 1 or not counts.imbalance:
        return originals

    minority = materialize(minority_rows(vectors, counts))
    n_minority = min(counts)
    n_draws = counts.imbalance
    n_features = vector_width(minority)
    positions = _index_minority_rows(minority, counts, seed).select(
        READING_ID, "position"
    )
    neighbours = nearest_neighbours(minority, k, exact=exact)
    # Duplicate vectors share the same few neighbours. Looking up the reading itself returns the
    # same vector and prevents those ids from becoming hot join keys.
    segments = lookup_join(
        neighbours, n_minority * k, materialize(positions), n_minority, READING_ID
    ).select(
        F.expr(f"position * {k} + neighbour_rank - 1 AS segment"),
        F.expr(f"{READING_ID} AS start_id"),
        F.expr(f"if(distance = 0, {READING_ID}, neighbour_id) AS end_id"),
        "neighbour_id",
    )
    segment = random_index(n_minority * k, "segment", seed, "draw")
    samples = _generate_draws(vectors, n_draws).withColumn("segment", segment)
    samples = lookup_join(samples, n_draws, segments, n_minority * k, "segment")
    # Only ids have been shuffled so far. Join the vectors last to shuffle just one per sample.
    for side in ("end", "start"):
        endpoints = minority.selectExpr(
            f"{READING_ID} AS {side}_id", f"features AS {side}"
        )
        samples = lookup_join(
            samples, n_draws, endpoints, n_minority, f"{side}_id", n_features
        )
    minority_label = F.lit(counts.minority).cast(vectors.schema[LABEL].dataType)
    # Unroll per element: Spark interprets lambdas and would recompute the gap inside one.
    elements = ", ".join(
        f"start[{i}] + gap * (`end`[{i}] - start[{i}])" for i in range(n_features)
    )
    synthetic = (
        samples.withColumns({READING_ID: F.col("start_id"), LABEL: minority_label})
        .withColumn("gap", random_fraction("gap", seed, "draw"))
        .withColumn("features", F.expr(f"array({elements})"))
    )
    return originals.unionByName(synthetic.select(*originals.columns))


def rebalance(
    vectors: DataFrame,
    strategy: str,
    seed: int = DEFAULT_SEED,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Resample with one of ``STRATEGIES`` and return the row id columns, label and ``features``.

    ``smote`` uses approximate neighbours; ``smote_exact`` is also accepted. Passing ``counts``
    saves a scan for both.
    """
    match strategy:
        case "baseline":
            resampled = _with_null_draw(vectors)
        case "over_sampling":
            resampled = oversample(vectors, seed)
        case "smote" | "smote_exact":
            resampled = smote(
                vectors, seed=seed, exact=strategy == "smote_exact", counts=counts
            )
        case "under_sampling":
            resampled = _with_null_draw(undersample(vectors, seed))
        case _:
            raise ValueError(f"unknown strategy {strategy!r}; choose from {STRATEGIES}")
    return resampled.select(*ROW_ID_COLUMNS, LABEL, "features")


def rebalanced_size(counts: ClassCounts, strategy: str) -> int:
    """Return an upper bound on the row count of ``rebalance`` without running it."""
    row_delta = {"baseline": 0, "under_sampling": -counts.imbalance}.get(
        strategy, counts.imbalance
    )
    return counts.total + row_delta


def with_class_weights(
    labelled: DataFrame, counts: ClassCounts | None = None
) -> DataFrame:
    """Add a ``weight`` column with mean 1 and the same total for each class present."""
    counts = counts or class_counts(labelled)
    n_classes = sum(n > 0 for n in counts)
    healthy_weight, failing_weight = (
        counts.total / (n_classes * n) if n else 0.0 for n in counts
    )
    return labelled.withColumn(
        "weight", F.when(F.col(LABEL) == 1, failing_weight).otherwise(healthy_weight)
    )
