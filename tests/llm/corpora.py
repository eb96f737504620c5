"""Helpers for building small test corpora. All text, including low-quality text, is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.runtime import create_local_dataframe

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id_key",
        "text_key",
        "row",
        "key",
        "salt",
        "count",
        "size",
        "shard",
        "slot",
        "piece",
    ),
    *(
        "score",
        "fingerprint",
        "root",
        "lane",
        "rank",
        "position",
        "chunks",
        "guess",
        "a.b",
        "x`y",
    ),
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("th", "er", "ing", "on", "wh", "ed", "ly"),
    "bb": ("sch", "ung", "ei", "ö", "keit", "pf", "zu"),
    "cc": ("ни", "ко", "ва", "ст", "ое", "ля", "пр"),
}


def generate_prose(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate sentences of random words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 5)) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 2], k=n_words)
    return "".join("".join(word) + sep for word, sep in zip(words, separators)).strip()


def generate_low_quality_text(seed: int) -> str:
    """Generate all-caps, symbol-heavy, repetitive or single-word text, depending on the seed."""
    words = generate_prose(seed, 80).split()
    variants = (
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[0]} " * 90,
        words[0],
    )
    return variants[seed % len(variants)]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with nulls, blanks, very long texts, duplicates and a skewed group."""
    shared_text = generate_prose(1, 60)
    long_text = generate_prose(2, 200_000)
    return [
        *((n, generate_prose(100 + n, 20 + 7 * n)) for n in range(30)),
        *((100 + n, generate_prose(3, 70)) for n in range(300)),
        *(
            (
                500 + n,
                f"{generate_prose(200 + n, n)} {shared_text}\n{generate_prose(300 + n, 9)}",
            )
            for n in range(20)
        ),
        (600, None),
        (601, None),
        (602, ""),
        (603, " \t\r\n\v\f "),
        (604, "one"),
        (605, "ONE"),
        (606, "Ünï côde \x00 İ ß 😀 end"),
        (607, "ünï côde \x00 İ ß 😀 end"),
        (608, long_text),
        (609, long_text.upper()),
        (610, long_text[:-1] + "?"),
        (611, "x" * 300_000),
        (612, "again " * 100),
        (700, generate_prose(4, 50)),
        (700, generate_prose(4, 50)),
        (700, generate_prose(5, 50)),
        (None, generate_prose(6, 50)),
        (None, generate_prose(100, 20)),
        (-(2**63), shared_text),
        (2**62, shared_text.replace(" ", "  ")),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with ``CONFLICTING_COLUMN_NAMES`` added."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_local_dataframe(spark, rows, schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    """Count rows per combination of column values, converting arrays to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and only the given conflicting columns were replaced."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != "extra"} == set(
        replaced_columns
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
