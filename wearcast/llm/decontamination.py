"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of shingles, and a document can contain the window only if
it contains all of them. With shingles ordered by ascending corpus frequency, the prefix that any
match must share is a single token: the window's rarest shingle. That token is the only join key.
Length and position filters prune candidates where the window cannot fit, and the remaining
candidates are verified word by word.

The benchmark stays distributed regardless of its size. Only a bounded-size Bloom filter is
broadcast, to drop shingles that appear in no item before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, keyed_texts, text_or_empty
from wearcast.llm.skew import salted_join
from wearcast.llm.words import (
    Words,
    build_translation_table,
    ragged_range,
    rolling_hashes,
    sliced,
)
from wearcast.runtime import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATED_PERCENT = 5

# The Bloom filter uses 64-bit cells; each shingle sets two bits in a single cell.
CELLS_PER_SHINGLE = 8
MAX_FILTER_CELLS = 2**22

_ALPHABET = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_CANDIDATES_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, doc_id bigint, n_words bigint, "
    "candidates array<struct<shingle: bigint, position: bigint, before: bigint, context: string>>"
)


class _ShingleFilter(NamedTuple):
    """Blocked Bloom filter over shingle hashes. ``sizes`` lists the shingle lengths in words."""

    cells: np.ndarray
    sizes: list[int]

    def search(self, words: Words) -> np.ndarray:
        """Return possible matches as three rows (text index, position, hash), sorted by text."""
        word_hashes = words.hashes()
        matches = [np.empty((3, 0), np.int64)]
        for size in self.sizes:
            hashes = rolling_hashes(word_hashes, size).view(np.int64)
            cell = self.cells[(hashes >> 12) & (len(self.cells) - 1)]
            starts = np.flatnonzero(
                (cell >> (hashes & 63)) & (cell >> (hashes >> 6 & 63)) & 1
            )
            text_idx = np.searchsorted(words.first, starts, side="right") - 1
            in_bounds = starts + size <= words.first[text_idx + 1]
            matches.append(
                np.stack([text_idx, starts - words.first[text_idx], hashes[starts]])[
                    :, in_bounds
                ]
            )
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0], kind="stable")]


def _broadcast_filter(shingles: DataFrame) -> Broadcast:
    stats = shingles.agg(
        F.approx_count_distinct("shingle"), F.collect_set("shingle_size")
    )
    n_shingles, sizes = stats.first()
    cells = np.zeros(
        min(1 << (CELLS_PER_SHINGLE * n_shingles).bit_length(), MAX_FILTER_CELLS), int
    )
    nonzero_cells = (
        shingles.groupBy(F.expr(f"shiftright(shingle, 12) & {len(cells) - 1} AS cell"))
        .agg(
            F.expr(
                "bit_or((1L << int(shingle & 63)) | (1L << int(shingle >> 6 & 63))) AS bits"
            )
        )
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(_ShingleFilter(cells, sizes))


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], window: int, shingle: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per sliding window of each item, with its shingle hashes in order."""
    for batch in sliced(batches):
        words = Words(batch["text"], _ALPHABET)
        window_sizes = np.clip(words.counts, 1, window)
        item_idx, position = ragged_range(words.counts - window_sizes + 1)
        starts = words.first[item_idx] + position
        size = window_sizes[item_idx]
        shingle_size = np.minimum(size, shingle)
        n_shingles = size - shingle_size + 1
        window_idx, offset = ragged_range(n_shingles)
        word_hashes = words.hashes()
        hashes = np.empty(len(window_idx), np.uint64)
        for length in np.unique(shingle_size):
            mask = shingle_size[window_idx] == length
            hashes[mask] = rolling_hashes(word_hashes, length)[
                (starts[window_idx] + offset)[mask]
            ]
        list_offsets = np.concatenate([[0], np.cumsum(n_shingles)]).astype(np.int32)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_idx),
                "passage": pa.array(words.runs(starts, size), pa.string()),
                "size": size,
                "shingle_size": shingle_size,
                "shingles": pa.ListArray.from_arrays(
                    list_offsets, hashes.view(np.int64)
                ),
            }
        )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        _, _, hashes = wanted.value.search(Words(batch["text"], _ALPHABET))
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
        )


def _select_prefix_tokens(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each distinct window's least frequent ``shingle`` in ``texts`` and its ``offset``."""
    window_cols = ["passage", "size", "shingle_size"]
    tokens = windows.select(
        *window_cols, F.posexplode("shingles").alias("offset", "shingle")
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, wanted=_broadcast_filter(tokens)),
        "shingle bigint, n bigint",
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    return (
        salted_join(tokens, frequencies, ["shingle"], ["passage"], "left")
        .groupBy(window_cols)
        .agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset")).alias(
                "rarest"
            )
        )
        .select(*window_cols, "rarest.shingle", "rarest.offset")
    )


def _find_candidates(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its candidate prefix tokens and the context needed to verify them."""
    for batch in sliced(batches):
        words = Words(batch["text"], _ALPHABET)
        text_idx, position, hashes = wanted.value.search(words)
        n_before = np.minimum(position, window - 1)
        size = n_before + np.minimum(words.counts[text_idx] - position, window)
        context = pa.array(
            words.runs(words.first[text_idx] + position - n_before, size), pa.string()
        )
        candidates = pa.StructArray.from_arrays(
            [hashes, position, n_before, context],
            ["shingle", "position", "before", "context"],
        )
        list_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "candidates", pa.ListArray.from_arrays(list_offsets, candidates)
            )
        )


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of each occurrence of a window's ``passage`` by document."""
    candidates = scanned.select(*ROW_KEY, "n_words", F.inline("candidates"))
    return (
        salted_join(candidates, prefixes, ["shingle"], [*ROW_KEY, "position"])
        .where("size <= n_words")
        .withColumn("start", F.expr("position - offset"))
        .where(
            "CASE WHEN start >= 0 AND start + size <= n_words THEN passage = "
            "array_join(slice(split(context, ' '), int(before - offset + 1), int(size)), ' ') END"
        )
        .selectExpr(*ROW_KEY, "passage", "start", "start + size AS end")
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into maximal ``spans`` and count their words (``n_hit``)."""
    doc_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Find where documents contain a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window_words`` is a single window. Returns, per input row: ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (zero-based, end-exclusive),
    ``item_ids`` (sorted strings), ``contaminated`` (at least ``contaminated_percent`` percent of
    the words match) and the ``ROW_KEY``.

    Null and empty texts have no words, so they never match. An item with a null id can match but
    is omitted from ``item_ids``, and a duplicate item is listed once. Duplicate documents get the
    same result, and a null ``doc_id`` is preserved. Texts may have any length and other columns
    are ignored. Empty ``docs`` produces no rows, and empty ``items`` produces no matches.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles have at least one word")
    texts = keyed_texts(docs)
    windows = materialize(
        items.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ).mapInArrow(
            partial(_extract_item_windows, window=window_words, shingle=shingle_words),
            "item_id string, passage string, size long, shingle_size long, shingles array<long>",
        )
    )
    prefixes = materialize(_select_prefix_tokens(texts, windows))
    search = partial(
        _find_candidates, wanted=_broadcast_filter(prefixes), window=window_words
    )
    scanned = materialize(texts.mapInArrow(search, _CANDIDATES_SCHEMA))
    occurrences = materialize(_find_occurrences(scanned, prefixes))
    passage_items = windows.select("passage", "item_id").distinct()
    matched_items = (
        salted_join(occurrences, passage_items, ["passage"], ROW_KEY)
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = _merge_hit_spans(occurrences).join(matched_items, ROW_KEY)
    return scanned.join(hits.hint("merge"), ROW_KEY, "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce(100 * n_hit >= {contaminated_percent} * n_words, false) AS contaminated",
        *ROW_KEY,
    )
