"""Deduplicate runs of lines using content-defined chunking.

A chunk ends after a line if a rolling hash of the last few line hashes is divisible by the mean
chunk length, unless that would leave the chunk or the remaining text below the minimum length.
Apart from its edges, a shared passage is therefore chunked the same way wherever it appears. Every
chunk is checked: hashes identify candidate duplicates, and only the candidates' bytes are shuffled
and compared.

Both aggregations return the chunks to retain, at most one per group, so a chunk that appears in
most documents is only aggregated and never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.common import with_pushdown_barrier
from wearcast.llm.documents import ROW_KEY, keyed_texts

ROLLING_LINES = 2
MEAN_CHUNK_LINES = 3
MIN_CHUNK_LINES = 2


def _chunk_ends(
    rolling_hashes: Column, n_lines: Column, mean_lines: int, min_lines: int
) -> Column:
    """Return each chunk's exclusive end line. Only a whole text can be under ``min_lines``."""

    def is_boundary(line_hash: Column, line_idx: Column) -> Column:
        n_remaining = n_lines - line_idx - 1
        return (n_remaining == 0) | (
            (line_hash % mean_lines == 0) & (n_remaining >= min_lines)
        )

    markers = F.transform(
        rolling_hashes, lambda h, i: F.when(is_boundary(h, i), "|").otherwise("-")
    )
    # Match each chunk and clear markers before min_lines. A fold would copy all ends per append.
    n_skip = min_lines - 1
    pruned = F.regexp_replace(
        F.array_join(markers, ""), f".{{{n_skip}}}(-*[|])", "-" * n_skip + "$1"
    )
    return F.array_compact(
        F.transform(F.split(pruned, ""), lambda m, i: F.when(m == "|", i + 1))
    )


def _with_chunks(
    texts: DataFrame, rolling_lines: int, mean_lines: int, min_lines: int
) -> DataFrame:
    """Replace ``text`` with ``chunks``, an array of (``first_line``, ``n_lines``, ``text``)."""
    rolling_hashes = F.expr("hashes")
    for lag in range(1, rolling_lines):
        lagged = F.expr(
            f"slice(concat(array_repeat(0L, {lag}), hashes), 1, size(hashes))"
        )
        rotated = F.transform(
            lagged,
            lambda h: F.shiftleft(h, lag).bitwiseOR(F.shiftrightunsigned(h, 64 - lag)),
        )
        rolling_hashes = F.zip_with(
            rolling_hashes, rotated, lambda x, y: x.bitwiseXOR(y)
        )
    ends = _chunk_ends(rolling_hashes, F.size("hashes"), mean_lines, min_lines)
    # Index into lines directly: inside a lambda, slice would copy all lines for every chunk.
    chunks = F.expr(
        """zip_with(slice(array_prepend(ends, 0), 1, size(ends)), ends, (start, stop) -> struct(
               start AS first_line,
               stop - start AS n_lines,
               array_join(transform(sequence(start, stop - 1), i -> lines[i]), '\\n') AS text))"""
    )
    return (
        texts.withColumn("lines", with_pushdown_barrier(F.split("text", "\n")))
        .withColumn(
            "hashes",
            with_pushdown_barrier(F.transform("lines", lambda line: F.xxhash64(line))),
        )
        .withColumn("ends", with_pushdown_barrier(ends))
        .withColumn("chunks", with_pushdown_barrier(chunks))
        .drop("text", "lines", "hashes", "ends")
    )


def _chunk_hash() -> Column:
    return F.xxhash64("text")


def _find_retained_chunks(
    chunks: DataFrame, dedup_key: Column, keep_first: bool, name: str
) -> DataFrame:
    """Collect the ``first_line`` of each document's retained chunks into the array ``name``.

    A chunk is retained if its key is unique or, with ``keep_first``, it is the first occurrence.
    """
    # Include doc_id so both joins need the same columns and can reuse one shuffle of the texts.
    earliest = F.min(F.struct(*ROW_KEY, "first_line", "doc_id"))
    groups = chunks.groupBy(dedup_key).agg(
        F.count("*").alias("n"), earliest.alias("earliest")
    )
    return (
        (groups if keep_first else groups.where("n = 1"))
        .select("earliest.*")
        .groupBy(ROW_KEY)
        .agg(F.collect_list("first_line").alias(name))
        .hint("merge")
    )


def _split_retained_chunks(chunked: DataFrame, *retained_cols: str) -> DataFrame:
    """Split ``chunks`` into ``kept`` (listed in any ``retained_cols`` array) and ``rest``."""
    retained_sql = ", ".join(f"coalesce({name}, array())" for name in retained_cols)
    # After sorting, a retained chunk's first_line appears twice in a row, avoiding a per-chunk search.
    merged = F.expr(f"sort_array(concat(chunks.first_line, {retained_sql}))")
    flags = (
        "array_compact(transform(merged, (line, i) -> "
        "if(line <=> get(merged, i - 1), NULL, line <=> get(merged, i + 1))))"
    )
    marked = F.expr(
        f"zip_with(chunks, {flags}, (chunk, listed) -> struct(chunk, listed AS stays))"
    )
    return (
        chunked.withColumn("merged", with_pushdown_barrier(merged))
        .withColumn("marked", with_pushdown_barrier(marked))
        .withColumn("kept", F.expr("filter(marked, m -> m.stays).chunk"))
        .withColumn("rest", F.expr("filter(marked, m -> NOT m.stays).chunk"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    mean_lines: int = MEAN_CHUNK_LINES,
    min_lines: int = MIN_CHUNK_LINES,
    keep_first: bool = True,
) -> DataFrame:
    """Remove chunks that are byte-identical to another chunk in the corpus.

    Chunks have at least ``min_lines`` lines; a shorter text is a single chunk. Every chunk is
    compared, so a later duplicate of an entire text has all its lines removed.

    Lines are split on line feeds. With ``keep_first``, the first occurrence by id and then position
    is retained. Returns, per input row: ``doc_id``, ``n_lines``, ``n_removed`` (lines), ``removed``
    (zero-based ``first_line`` and ``n_lines`` of each removed chunk) and ``kept_text`` (the
    remaining lines, unmodified).

    Null texts are treated as empty, and an empty text has one empty line. Null ids sort last. Rows
    with the same id and text get the same result, so they can all count as the first occurrence.
    Texts may have any length, other columns are ignored, and empty input produces an empty result.
    """
    if min(rolling_lines, mean_lines, min_lines) < 1:
        raise ValueError("all numbers of lines must be at least 1")
    texts = keyed_texts(docs)
    chunk_args = (rolling_lines, mean_lines, min_lines)

    chunks = _with_chunks(texts, *chunk_args).select(
        *ROW_KEY, "doc_id", F.inline("chunks")
    )
    by_hash = _find_retained_chunks(chunks, _chunk_hash(), False, "by_hash")
    hash_checked = texts.join(by_hash, ROW_KEY, "left")

    split_chunks = _split_retained_chunks(
        _with_chunks(hash_checked, *chunk_args), "by_hash"
    )
    candidates = split_chunks.select(*ROW_KEY, "doc_id", F.inline("rest"))
    by_bytes = _find_retained_chunks(candidates, F.col("text"), keep_first, "by_bytes")
    verified = hash_checked.join(by_bytes, ROW_KEY, "left")

    return _split_retained_chunks(
        _with_chunks(verified, *chunk_args), "by_hash", "by_bytes"
    ).selectExpr(
        "doc_id",
        "aggregate(marked, 0L, (n, m) -> n + m.chunk.n_lines) AS n_lines",
        "aggregate(rest, 0L, (n, chunk) -> n + chunk.n_lines) AS n_removed",
        "transform(rest, c -> struct(c.first_line AS first_line, c.n_lines AS n_lines)) AS removed",
        "array_join(kept.text, '\\n') AS kept_text",
    )
