"""Stratified random splits and folds with exact class counts.

Conceptually, each class is ordered by a random key and divided into buckets of the requested
sizes. Only the boundary keys are looked up (see ``quantiles``); each row is then assigned to a
bucket by comparing its key with them. No rows are sorted or shuffled, and the result depends only
on the row IDs and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import LABEL, READING_ID
from wearcast.functions.common import percent
from wearcast.functions.randomness import DEFAULT_SEED, random_key
from wearcast.operators.quantiles import OrderStatistics
from wearcast.operators.series import Series
from wearcast.runtime import create_local_dataframe

TEST_SHARE = 0.2
N_FOLDS = 5
SPLITS = ("train", "test")


class ClassCounts(NamedTuple):
    """Row counts per class, indexable by label."""

    healthy: int
    failing: int

    @property
    def total(self) -> int:
        return self.healthy + self.failing

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.failing <= self.healthy)

    @property
    def imbalance(self) -> int:
        """Majority minus minority count; 0 if a class is absent, as balancing is impossible."""
        return max(self) - min(self) if min(self) else 0


def class_counts(labelled_df: DataFrame) -> ClassCounts:
    """Count the rows in each class, reading only the label column."""
    counts_df = labelled_df.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    )
    return ClassCounts(*counts_df.first())


def stratified_bucket(
    labelled_df: DataFrame,
    key: Column,
    get_bucket_sizes: Callable[[ClassCounts], Sequence[Sequence[int]]],
) -> Column:
    """Return each row's zero-based bucket index within its class, ordered by ``key``.

    ``get_bucket_sizes`` returns the sizes of all buckets except the last, for labels 0 and 1.
    """
    keys_by_class = {(label,): F.when(F.col(LABEL) == label, key) for label in (0, 1)}
    key_stats = OrderStatistics(Series(labelled_df, {LABEL: "int"}, keys_by_class))
    counts = ClassCounts(*(key_stats.sizes.get((label,), 0) for label in (0, 1)))
    boundary_ranks = {
        (label,): [rank for rank in accumulate(sizes) if rank < counts[label]]
        for label, sizes in enumerate(get_bucket_sizes(counts))
    }
    boundary_keys = key_stats.at_ranks(boundary_ranks)
    healthy_bucket, failing_bucket = (
        sum(
            ((key >= boundary_keys[series, rank]).cast("int") for rank in ranks),
            F.lit(0),
        )
        for series, ranks in boundary_ranks.items()
    )
    return F.when(F.col(LABEL) == 1, failing_bucket).otherwise(healthy_bucket)


def held_out_counts(counts: ClassCounts, share: float) -> ClassCounts:
    """Return the class counts for a holdout set of ``share`` of all rows, rounded up.

    The failing class is allocated proportionally, rounded half up.
    """
    n_holdout = math.ceil(Fraction(str(share)) * counts.total)
    n_failing = (
        (2 * counts.failing * n_holdout + counts.total) // (2 * counts.total)
        if n_holdout
        else 0
    )
    return ClassCounts(n_holdout - n_failing, n_failing)


class SplitCounts(NamedTuple):
    """Cumulative rows processed (``seen``) and held out (``held``) in an incremental split."""

    seen: ClassCounts = ClassCounts(0, 0)
    held: ClassCounts = ClassCounts(0, 0)

    def due(self, counts: ClassCounts, share: float) -> ClassCounts:
        """Return how many of ``counts`` new rows to hold out without accumulating rounding error."""
        target = held_out_counts(_add_class_counts(self.seen, counts), share)
        return ClassCounts(
            *(min(max(target[c] - self.held[c], 0), counts[c]) for c in (0, 1))
        )

    def after(self, counts: ClassCounts, share: float) -> SplitCounts:
        """Return the updated totals after splitting a batch with the given class ``counts``."""
        return SplitCounts(
            _add_class_counts(self.seen, counts),
            _add_class_counts(self.held, self.due(counts, share)),
        )


def _add_class_counts(left: ClassCounts, right: ClassCounts) -> ClassCounts:
    return ClassCounts(left.healthy + right.healthy, left.failing + right.failing)


def with_split(
    labelled_df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    previous_counts: SplitCounts = SplitCounts(),
) -> DataFrame:
    """Add a ``split`` column (train or test), preserving class proportions exactly.

    Given ``previous_counts`` from earlier batches, the proportions hold for all batches combined.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    bucket = stratified_bucket(
        labelled_df,
        random_key("split", seed, READING_ID),
        lambda counts: [[n] for n in previous_counts.due(counts, test_share)],
    )
    return labelled_df.withColumn(
        "split", F.when(bucket == 0, "test").otherwise("train")
    )


def fold_number(
    labelled_df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    id_columns: Sequence[str] = (READING_ID,),
) -> Column:
    """Return each row's one-based fold number. ``id_columns`` must uniquely identify a row.

    Fold sizes match a round-robin assignment of all healthy rows followed by all failing rows, so
    they differ by at most one row, both overall and within each class.
    """

    def count_fold_rows(n_rows: int, fold: int) -> int:
        return len(range(fold, n_rows, n_folds))

    def get_fold_sizes(counts: ClassCounts) -> list[list[int]]:
        healthy_sizes = [
            count_fold_rows(counts.healthy, fold) for fold in range(n_folds - 1)
        ]
        return [
            healthy_sizes,
            [
                count_fold_rows(counts.total, fold) - n
                for fold, n in enumerate(healthy_sizes)
            ],
        ]

    return (
        stratified_bucket(
            labelled_df, random_key("folds", seed, *id_columns), get_fold_sizes
        )
        + 1
    )


def set_sizes(
    labelled_df: DataFrame,
    column: str,
    set_names: Sequence[str],
    size_column: str = "n_readings",
) -> DataFrame:
    """Return the size and class balance of each named set in ``column``, including empty sets."""
    counts_df = labelled_df.groupBy(column).agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("failing")
    )
    sets_df = create_local_dataframe(
        labelled_df.sparkSession, zip(set_names), f"{column} string"
    )
    return sets_df.join(counts_df, column, "left").select(
        column,
        F.expr(f"coalesce(n, 0) AS {size_column}"),
        F.expr("coalesce(n - failing, 0) AS n_healthy"),
        F.expr("coalesce(failing, 0) AS n_failing"),
        percent("failing", "n").alias("failure_pct"),
    )
