"""Incremental token counts that avoid re-encoding whole documents after edits.

``count_tokens`` builds a segment tree per document, as two arrays that can be stored alongside it.
``apply_edits`` updates texts and trees together, re-encoding only the segments around each edit.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.documents import passthrough_struct, text_or_empty
from wearcast.llm.token_tree import Segmenter, TokenTree
from wearcast.llm.words import text_chunk_slices
from wearcast.sources.outputs import read_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 * 2**20
SEGMENT_CHARS = 256

# Pre-tokenization pattern for byte-level BPE.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that matches whitespace in blocks to avoid a regex stack overflow on long runs.
_PATTERN = PRE_TOKEN.replace(r"\s+(?!\S)", r"(?:\s{256})*\s{1,256}(?!\S)")

_TREE = "struct<chars: array<int>, tokens: array<int>>"
_ARROW_TREE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_ARROW_EDITED = pa.struct(
    {"text": pa.string(), "token_tree": _ARROW_TREE, "n_encoded": pa.int64()}
)


@dataclass
class Vocabulary:
    """The merge ranks of a byte-level BPE. Each worker process builds its encoder once."""

    ranks: dict[bytes, int]
    encoder: tiktoken.Encoding | None = None

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, treating special token strings as ordinary text."""
        if self.encoder is None:
            self.encoder = tiktoken.Encoding(
                "corpus",
                pat_str=_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens={},
            )
        return len(self.encoder.encode_ordinary(text))


def load_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Vocabulary]:
    """Load and broadcast a ``.tiktoken`` rank file, from ``TOKENIZER_DIR`` by default."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    )
    content = read_bytes(spark, path, "the vocabulary", MAX_VOCABULARY_BYTES + 1)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is not a rank file of at most {MAX_VOCABULARY_BYTES} bytes"
        )
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return spark.sparkContext.broadcast(Vocabulary(ranks))


def count_tokens(
    docs: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the text's exact token count, and the ``token_tree`` it is derived from.

    Null and empty texts have zero tokens. Rows are processed independently with no shuffle, so ids,
    duplicates and text lengths do not matter. Other columns pass through unless they have one of
    the two new names. Empty input returns an empty result.
    """
    if segment_chars < 1:
        raise ValueError("a segment has at least one character")

    @F.arrow_udf(_TREE)
    def build_token_trees(texts: pa.Array) -> pa.Array:
        segmenter = Segmenter(vocabulary.value.count, segment_chars)
        return pa.array(
            [vars(TokenTree.of(segmenter(t.as_py()))) for t in texts], _ARROW_TREE
        )

    with_trees = docs.withColumn("token_tree", build_token_trees(text_or_empty()))
    return with_trees.withColumn("n_tokens", F.expr("bigint(token_tree.tokens[1])"))


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add ``edits`` from a log of ``doc_id``, ``step``, ``start``, ``end``, ``inserted``.

    Each document's edits are sorted by step, then offset. Edits matching no document are ignored.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("step", "start", "end", "inserted"))
    )
    edits_by_doc = edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return docs.drop("edits").join(edits_by_doc.hint("merge"), "doc_id", "left")


def _apply_document_edits(
    text: str, stored_tree: dict | None, edits: list | None, segmenter: Segmenter
) -> dict:
    if stored_tree and stored_tree["chars"][1] == len(text):
        tree, n_encoded = TokenTree(**stored_tree), 0
    else:
        tree = TokenTree.of(segmenter(text))
        n_encoded = len(text)
    for edit in edits or []:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            inserted = edit["inserted"] or ""
            n_encoded += tree.edit(text, start, end, inserted, segmenter)
            text = text[:start] + inserted + text[end:]
    return {"text": text, "token_tree": vars(tree), "n_encoded": n_encoded}


def apply_edits(
    docs: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the ``edits`` column to ``text``, ``token_tree`` and ``n_tokens``, then drop it.

    Each edit replaces ``text[start:end]`` with ``inserted``, using zero-based character offsets
    into the result of the previous edits. Adds ``n_encoded``, the number of characters re-encoded.

    Offsets are clamped to the text. An ``end`` that is null or before ``start`` deletes nothing, a
    null ``inserted`` inserts nothing, and an edit with a null ``start`` is skipped. Null text is
    treated as empty. The tree is rebuilt if it is null or does not match the text length.
    Rows are processed independently and other columns pass through, as in ``count_tokens``.
    """

    @F.arrow_udf(f"text string, token_tree {_TREE}, n_encoded bigint")
    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        segmenter = Segmenter(vocabulary.value.count, segment_chars)
        results = []
        for chunk in text_chunk_slices(texts):
            rows = zip(*(column[chunk].to_pylist() for column in (texts, trees, edits)))
            results.append(
                pa.array(
                    [_apply_document_edits(*row, segmenter) for row in rows],
                    _ARROW_EDITED,
                )
            )
        return pa.concat_arrays(results)

    passthrough = passthrough_struct(docs, "edits", "n_tokens", *_ARROW_EDITED.names)
    return docs.select(
        passthrough, edit_batch(text_or_empty(), "token_tree", "edits").alias("new")
    ).select(
        "row.*", "new.*", F.expr("bigint(new.token_tree.tokens[1])").alias("n_tokens")
    )
