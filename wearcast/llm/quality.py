"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

Each document has a strength that is linear in its features. The odds that one is preferred to
another are ``exp`` of the difference of their strengths, so the weights are fitted by logistic
regression on feature differences. Features are piecewise-linear ramps between quantiles of the text
metrics, which lets the model penalize both high and low values of a metric.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.randomness import DEFAULT_SEED, random_key
from wearcast.llm.documents import ROW_KEY, keyed_texts
from wearcast.llm.text_measures import METRIC_NAMES, compute_text_metrics
from wearcast.llm.words import text_chunk_slices
from wearcast.operators.quantiles import OrderStatistics
from wearcast.operators.series import Series
from wearcast.runtime import materialize

MAX_TRAINING_EXAMPLES = 20_000
PAIRS_PER_EXAMPLE = 2
RAMPS_PER_MEASURE = 8
ACCEPTANCE_THRESHOLD = 0.3

_RANKING_RIDGE = 1.0
_CALIBRATION_RIDGE = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A fitted model: ``knots`` per metric, a weight per ramp between two knots, and an offset."""

    knots: np.ndarray
    weights: np.ndarray
    offset: float = 0.0

    def strengths(self, metrics: np.ndarray) -> np.ndarray:
        """Return each row's strength, summed row-wise so that it does not depend on batching."""
        return (_ramp_features(metrics, self.knots) * self.weights).sum(
            axis=1
        ) + self.offset


def _ramp_features(metrics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    scaled = (metrics[:, :, None] - knots[:, :-1]) / np.maximum(np.diff(knots), 1e-3)
    return np.clip(scaled, 0, 1).reshape(len(metrics), knots[:, 1:].size)


def _measure_texts(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [compute_text_metrics(texts[chunk]) for chunk in text_chunk_slices(texts)]
    )


def _fit_logistic_weights(features: np.ndarray, ridge: float) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, treating each row as a positive example."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, features @ weights))
        hessian = (
            features.T * (error_prob * (1 - error_prob))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, error_prob @ features - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _fit_ranker(metrics: np.ndarray, winners: np.ndarray, losers: np.ndarray) -> Ranker:
    knot_sample = metrics if len(metrics) else np.zeros((1, len(METRIC_NAMES)))
    knots = np.quantile(
        knot_sample, np.linspace(0.005, 0.995, RAMPS_PER_MEASURE + 1), axis=0
    ).T
    features = _ramp_features(metrics, knots)
    return Ranker(
        knots,
        _fit_logistic_weights(features[winners] - features[losers], _RANKING_RIDGE),
    )


def _measure_sample(docs: DataFrame, sample: DataFrame) -> tuple[pa.Table, np.ndarray]:
    """Collect the rows of a bounded ``sample`` found in ``docs``, sorted by id, with metrics."""

    @F.arrow_udf("array<double>")
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(_measure_texts(texts)))

    rows = (
        keyed_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .select(*sample.columns, "text_key", metrics_udf("text").alias("measures"))
        .groupBy(sample.columns)
        .agg(F.min_by("measures", "text_key").alias("measures"))
        .toArrow()
        .sort_by([(name, "ascending") for name in sample.columns])
    )
    return rows, rows["measures"].combine_chunks().flatten().to_numpy().reshape(
        -1, len(METRIC_NAMES)
    )


def fit_on_preferences(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_TRAINING_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> Ranker:
    """Fit a ranker on a random sample of up to ``max_pairs`` (``winner``, ``loser``) preferences.

    Both columns are document ids. Pairs with a null or unknown id are ignored.
    """
    sort_key = random_key("preferences", seed, "winner", "loser")
    sample = materialize(
        pairs.select("winner", "loser").dropna().orderBy(sort_key).limit(max_pairs)
    )
    ids = sample.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    ).distinct()
    rows, metrics = _measure_sample(docs, ids)
    known_ids = rows["doc_id"].to_numpy()
    pair_ids = np.stack([column.to_numpy() for column in sample.toArrow().columns])
    return _fit_ranker(
        metrics,
        *np.searchsorted(
            known_ids, pair_ids[:, np.isin(pair_ids, known_ids).all(axis=0)]
        ),
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> Ranker:
    """Fit a ranker on a random sample of up to ``max_examples`` labels (``doc_id``, ``quality``).

    Each example is paired with ``PAIRS_PER_EXAMPLE`` random examples of the other class, with
    label 1 preferred. The strengths are then calibrated to the log-odds of label 1. Labels other
    than 0 and 1, and labels without a matching document, are ignored. If either class is missing,
    all texts get the same strength.
    """
    valid_labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    sample = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(random_key("quality", seed, "doc_id"), "quality")
        .limit(max_examples)
    )
    rows, metrics = _measure_sample(docs, sample)
    is_positive = rows["quality"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not (len(positives) and len(negatives)):
        constant_ranker = _fit_ranker(metrics, positives[:0], negatives[:0])
        return replace(
            constant_ranker,
            offset=math.log((len(positives) + 1) / (len(negatives) + 1)),
        )

    rng = np.random.default_rng(seed)
    winners = np.concatenate(
        [
            positives.repeat(PAIRS_PER_EXAMPLE),
            rng.choice(positives, len(negatives) * PAIRS_PER_EXAMPLE),
        ]
    )
    losers = np.concatenate(
        [
            rng.choice(negatives, len(positives) * PAIRS_PER_EXAMPLE),
            negatives.repeat(PAIRS_PER_EXAMPLE),
        ]
    )
    ranker = _fit_ranker(metrics, winners, losers)
    design_matrix = np.column_stack([ranker.strengths(metrics), np.ones(len(metrics))])
    scale, offset = _fit_logistic_weights(
        np.where(is_positive[:, None], design_matrix, -design_matrix),
        _CALIBRATION_RIDGE,
    )
    return Ranker(ranker.knots, ranker.weights * scale, float(offset))


def predict_strength(text: Column | str, ranker: Ranker) -> Column:
    """Predict the Bradley-Terry strength of a document's full text, which must not be null."""

    @F.arrow_udf("double")
    def strength_udf(texts: pa.Array) -> pa.Array:
        return pa.array(ranker.strengths(_measure_texts(texts)))

    return strength_udf(text)


def _quantile_threshold(scored: DataFrame, reject_fraction: float | None) -> float:
    """Return a strength threshold with ``reject_fraction`` of the rows below it, or fewer on ties.

    Any value between two adjacent rows is a valid quantile. This picks the one closest to the
    threshold implied by the log-odds alone.
    """
    mean_bad_prob = F.avg(F.expr("1 / (1 + exp(strength))"))
    n_rows, expected_fraction = scored.agg(
        F.count("*"), F.coalesce(mean_bad_prob, F.lit(0.0))
    ).first()
    n_rejected = round(
        n_rows * (expected_fraction if reject_fraction is None else reject_fraction)
    )
    key = ("strength",)
    order_stats = OrderStatistics(
        Series(scored, {"name": "string"}, {key: F.col("strength")})
    )
    ranks = [rank for rank in (n_rejected - 1, n_rejected) if 0 <= rank < n_rows]
    strength_by_rank = order_stats.at_ranks({key: ranks})
    last_rejected = strength_by_rank.get((key, n_rejected - 1), -math.inf)
    first_accepted = strength_by_rank.get((key, n_rejected), math.inf)
    logit_threshold = math.log(ACCEPTANCE_THRESHOLD / (1 - ACCEPTANCE_THRESHOLD))
    return min(max(logit_threshold, last_rejected + 1e-9), first_accepted)


def classify_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Score all documents and reject the lowest ``reject_share``, using the exact quantile.

    The share defaults to the fraction of low-quality documents that a ranker from ``fit_on_labels``
    expects in this corpus, so nothing is rejected from a clean corpus. Returns, per row:
    ``doc_id``, ``strength``, ``score`` (strength mapped to [0, 1], with the cutoff at
    ``ACCEPTANCE_THRESHOLD``), ``accepted`` and the ``ROW_KEY``.

    Null text is scored as an empty string. Identical texts get the same score, and all ties at the
    cutoff are accepted. Null and duplicate ids are passed through. Texts may have any length, other
    columns are ignored, and empty input gives an empty result.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    texts = keyed_texts(docs)
    scored = materialize(
        texts.withColumn("strength", predict_strength("text", ranker)).drop("text")
    )
    odds_against = F.exp(
        F.lit(_quantile_threshold(scored, reject_share)) - F.col("strength")
    )
    score = ACCEPTANCE_THRESHOLD / (
        ACCEPTANCE_THRESHOLD + (1 - ACCEPTANCE_THRESHOLD) * odds_against
    )
    accepted = (score >= ACCEPTANCE_THRESHOLD).alias("accepted")
    return scored.select("doc_id", "strength", score.alias("score"), accepted, *ROW_KEY)
