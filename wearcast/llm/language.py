"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows that overlap by less than the widest filter, so every
position is covered once. The network scores windows in batches, and their log-probabilities are
averaged, weighted by each window's letter count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.randomness import DEFAULT_SEED, random_fraction, random_key
from wearcast.llm.byte_network import FILTER_WIDTHS, ByteNetwork, train
from wearcast.llm.documents import passthrough_struct, text_or_empty
from wearcast.llm.skew import salted_join
from wearcast.llm.words import text_chunk_slices

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_TRAINING_DOCS = 10_000
WINDOWS_PER_TRAINING_DOC = 3

_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


class LanguageModel(NamedTuple):
    """A ``network`` and its class labels. ``languages`` is empty if the model is untrained."""

    languages: list[str]
    network: ByteNetwork | None


def _split_into_windows(text: bytes) -> np.ndarray:
    """Split the text into overlapping rows of ``WINDOW_BYTES``, right-padded with spaces."""
    n_windows = max(-(-len(text) // _STRIDE), 1)
    padded = np.frombuffer(
        text.ljust((n_windows - 1) * _STRIDE + WINDOW_BYTES), np.uint8
    )
    return sliding_window_view(padded, WINDOW_BYTES)[::_STRIDE]


def _sample_training_windows(labelled: DataFrame, max_docs: int, seed: int) -> pa.Table:
    """Sample documents and return a few randomly placed windows of each, with its ``lang``."""
    valid_docs = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    labels = valid_docs.select("doc_id", "lang")
    # Scale each random draw by its language's document count to roughly balance the sample.
    priority = random_fraction("language", seed, "doc_id") * F.col("count")
    sample = (
        salted_join(labels, labels.groupBy("lang").count(), ["lang"], ["doc_id"])
        .orderBy(priority, "doc_id")
        .limit(max_docs)
    )
    n_offsets = F.greatest(F.length("body") - WINDOW_BYTES + 1, F.lit(1))
    start = F.pmod(random_key("window", seed, "doc_id", "draw"), n_offsets).cast("int")
    return (
        valid_docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
        .select(
            "doc_id",
            F.col("lang").cast("string"),
            F.col("text").cast("binary").alias("body"),
        )
        .withColumn("draw", F.explode(F.lit(list(range(WINDOWS_PER_TRAINING_DOC)))))
        .withColumn("bytes", F.substring("body", start + 1, WINDOW_BYTES))
        .drop("body")
        .where("length(bytes) > 0")
        .orderBy("doc_id", "draw", "lang", "bytes")
        .limit(max_docs * WINDOWS_PER_TRAINING_DOC)
        .toArrow()
    )


def fit_language_model(
    labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS, seed: int = DEFAULT_SEED
) -> LanguageModel:
    """Train on windows from a sample of ``max_docs`` documents (``doc_id``, ``text``, ``lang``).

    Rows with a null in any of these columns and windows without letters are excluded.
    """
    sample = _sample_training_windows(labelled, max_docs, seed)
    padded = b"".join(
        window.ljust(WINDOW_BYTES) for window in sample["bytes"].to_pylist()
    )
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    has_letter = _IS_LETTER_BYTE[windows].any(axis=1)
    if not has_letter.any():
        return LanguageModel([], None)
    languages, classes = np.unique(
        sample["lang"].to_numpy()[has_letter], return_inverse=True
    )
    return LanguageModel(languages.tolist(), train(windows[has_letter], classes, seed))


def _predict_probabilities(texts: pa.Array, network: ByteNetwork) -> np.ndarray:
    """Return probabilities of shape (texts, languages). Every text must contain a letter."""
    text_windows = [
        _split_into_windows(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    windows = np.vstack(text_windows)
    offsets = np.cumsum([0, *map(len, text_windows[:-1])])
    letter_counts = np.count_nonzero(_IS_LETTER_BYTE[windows], axis=1)[:, None]
    weighted_sum = np.add.reduceat(
        network.log_probabilities(windows) * letter_counts, offsets
    )
    mean_log_probs = weighted_sum / np.add.reduceat(letter_counts, offsets)
    likelihood = np.exp(mean_log_probs - mean_log_probs.max(axis=1, keepdims=True))
    return likelihood / likelihood.sum(axis=1, keepdims=True)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is
    untrained. Ties are broken alphabetically. Rows are scored independently without a shuffle, so
    any ids, duplicates and text lengths are supported. Existing ``lang_pred`` and ``score`` columns
    are replaced, other columns are preserved, and empty input produces an empty result.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        classes = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for chunk in text_chunk_slices(texts):
            rows = chunk.start + np.flatnonzero(has_letter[chunk])
            if model.languages and len(rows):
                probabilities = _predict_probabilities(texts.take(rows), model.network)
                classes[rows], score[rows] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
        labels = pa.array([*model.languages, UNDETERMINED]).take(classes)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    predictions = docs.select(
        passthrough_struct(docs, "lang_pred", "score"),
        predict(text_or_empty()).alias("guess"),
    )
    return predictions.select("row.*", "guess.*")
