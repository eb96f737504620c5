"""Permutation feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.columns import ENGINEERED_FEATURES, LABEL, READING_ID, SENSORS
from wearcast.functions.common import summary_row_number
from wearcast.functions.decisions import DEFAULT_THRESHOLD, prediction
from wearcast.functions.metrics import precision_recall_f1
from wearcast.functions.randomness import DEFAULT_SEED, random_key
from wearcast.operators.evaluation import confusion_counts, with_rates
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import with_random_position
from wearcast.runtime import materialize, create_local_dataframe

REPEATS = 10

# An estimate and a maintenance counter; the other sensors are physical measurements.
_NON_PHYSICAL_FEATURES = ("rul_hours", "hours_since_maintenance")


class Scorer(Protocol):
    """A model that predicts failure probability from feature vectors."""

    def score(self, vectors: DataFrame) -> DataFrame:
        """Add a ``probability`` column computed from ``features``."""

    def score_swaps(self, pairs: DataFrame) -> DataFrame:
        """Score a row per ``slot`` where ``features`` and ``donor`` differ, using the donor value."""
        swap_expr = (
            "concat(slice(features, 1, slot), array(donor[slot]), "
            "slice(features, slot + 2, size(features)))"
        )
        variants = (
            pairs.withColumn("slot", F.expr("explode(sequence(0, size(features) - 1))"))
            .where("features[slot] != donor[slot]")
            .withColumn("features", F.expr(swap_expr))
        )
        return self.score(variants.drop("donor"))


def feature_family() -> Column:
    """Classify the ``feature`` column as engineered, physical or other."""
    feature = F.col("feature")
    physical_sensors = [
        sensor for sensor in SENSORS if sensor not in _NON_PHYSICAL_FEATURES
    ]
    return (
        F.when(feature.isin(*ENGINEERED_FEATURES), "engineered")
        .when(feature.isin(physical_sensors), "physical")
        .otherwise("other")
    )


def importance_rank() -> Column:
    """Return the 1-based rank of each ``feature`` by descending ``importance``."""
    return summary_row_number(F.desc("importance"), "feature")


def _with_permuted_features(
    indexed_df: DataFrame, n_rows: int, width: int, repeats: int, seed: int
) -> DataFrame:
    """Pair each row with ``donor`` features from a random permutation, once per ``repeat``.

    Permutations are generated on ids alone, so only one vector per pair is shuffled.
    """
    repeated_ids = indexed_df.selectExpr(
        READING_ID, "position AS origin", f"explode(sequence(1, {repeats})) AS repeat"
    )
    sort_key = random_key("permute", seed, "repeat", READING_ID)
    permuted = with_random_position(repeated_ids, sort_key, n_rows, ["repeat"]).drop(
        READING_ID
    )
    lookup = indexed_df.selectExpr("position AS origin", "features AS donor")
    donors = lookup_join(
        permuted, n_rows * repeats, lookup, n_rows, "origin", width
    ).drop("origin")
    return lookup_join(donors, n_rows * repeats, indexed_df, n_rows, "position", width)


def permutation_importance(
    vectors: DataFrame,
    model: Scorer,
    feature_names: Sequence[str],
    *,
    repeats: int = REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the drop in F1 when each feature is permuted across all rows.

    ``vectors`` must have a reading id, a label and ``features``. Each repeat pairs every row with a
    donor row using a uniform permutation of the whole table, then replaces one feature at a time
    with the donor's value. All variants are scored in a single pass that counts prediction changes.
    """
    n_rows = vectors.count()
    scored_df = model.score(vectors.select(READING_ID, LABEL, "features"))
    indexed_df = materialize(
        with_random_position(scored_df, random_key("line up", seed, READING_ID), n_rows)
    )
    baseline = with_rates(confusion_counts(indexed_df, [])).first()

    predicted = prediction(DEFAULT_THRESHOLD)
    pairs = _with_permuted_features(
        indexed_df, n_rows, len(feature_names), repeats, seed
    ).select("repeat", LABEL, predicted.alias("before"), "features", "donor")
    confusion_deltas = (
        model.score_swaps(pairs)
        .withColumn("change", predicted - F.col("before"))
        .groupBy("slot", "repeat")
        .agg(
            F.expr(f"sum(change * {LABEL}) AS more_tp"),
            F.expr(f"sum(change * (1 - {LABEL})) AS more_fp"),
        )
    )
    f1_drop = F.lit(baseline.f1) - precision_recall_f1()["f1"]
    return (
        create_local_dataframe(
            vectors.sparkSession, enumerate(feature_names), "slot int, feature string"
        )
        .withColumn("repeat", F.expr(f"explode(sequence(1, {repeats}))"))
        .join(confusion_deltas, ["slot", "repeat"], "left")
        .selectExpr(
            "feature",
            f"{baseline.tp} + coalesce(more_tp, 0) AS tp",
            f"{baseline.fp} + coalesce(more_fp, 0) AS fp",
            f"{baseline.fn} - coalesce(more_tp, 0) AS fn",
        )
        .groupBy("feature")
        .agg(
            F.avg(f1_drop).alias("importance"),
            F.stddev_pop(f1_drop).alias("importance_std"),
        )
        .select(
            "feature",
            feature_family().alias("family"),
            F.lit(baseline.f1).alias("base_f1"),
            "importance",
            "importance_std",
            importance_rank().alias("importance_rank"),
        )
    )
