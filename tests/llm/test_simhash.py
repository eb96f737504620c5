"""Test SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    count_rows_by_value,
    documents,
    generate_prose,
    split_words,
)
from wearcast.llm.components import EDGE_SCHEMA, connected_components
from wearcast.llm.simhash import (
    fingerprint_components,
    near_duplicates,
    simhash_fingerprints,
)
from wearcast.runtime import create_local_dataframe


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def _expected_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return _to_signed_int64(
        sum(1 << b for b in range(64) if 2 * (hashes >> b & 1).sum() > len(hashes))
    )


def _brute_force_components(fingerprints, max_distance: int) -> dict[int, int]:
    values = np.unique(np.array(list(fingerprints), np.int64))
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    roots = values
    while (
        roots != (next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
    ).any():
        roots = next_roots
    return dict(zip(values.tolist(), roots.tolist()))


def _assert_components_match(
    spark, fingerprints: list[int], max_distance: int, **options
) -> None:
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    actual = dict(
        fingerprint_components(fingerprints_df, max_distance, **options).collect()
    )
    expected = _brute_force_components(fingerprints, max_distance)
    assert {value: actual.get(value, value) for value in fingerprints} == expected


def _flip_random_bits(rng: random.Random, bits: int, positions: range, n: int) -> int:
    return bits ^ sum(1 << position for position in rng.sample(positions, n))


def test_edge_case_fingerprints_and_components_match_reference(odd_docs, odd_rows):
    fingerprints = [_expected_fingerprint(text) for _, text in odd_rows]
    roots = _brute_force_components(fingerprints, 4)
    min_doc_ids = {}
    for (doc_id, _), value in zip(odd_rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[value]] = min(
                doc_id, min_doc_ids.get(roots[value], doc_id)
            )
    expected = Counter(
        (row[0], fp, min_doc_ids.get(roots[fp]))
        for row, fp in zip(odd_rows, fingerprints)
    )
    assert (
        count_rows_by_value(
            near_duplicates(odd_docs), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert expected[603, 0, 600] == 1


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (row,) = simhash_fingerprints(documents(spark, [(1, " Two\tWörds ")])).collect()
    assert (
        row.fingerprint
        == spark.range(1).select(F.xxhash64(F.lit("two wörds"))).first()[0]
    )


@pytest.mark.parametrize("max_distance", [1, 4, 5])
def test_components_match_for_every_split_of_bit_flips_between_halves(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = []
    for low_flips in range(max_distance + 2):
        for high_flips in [*range(max_distance + 2 - low_flips)] * 40:
            base = rng.getrandbits(64)
            flipped = _flip_random_bits(
                rng,
                _flip_random_bits(rng, base, range(32), low_flips),
                range(32, 64),
                high_flips,
            )
            fingerprints += [_to_signed_int64(base), _to_signed_int64(flipped)]
    _assert_components_match(spark, fingerprints, max_distance)


def test_skewed_bucket_is_compared_in_blocks_without_losing_edges(spark):
    rng = random.Random(1)
    base = _expected_fingerprint(generate_prose(1, 50)) % 2**64
    fingerprints = [
        _to_signed_int64(_flip_random_bits(rng, base, range(32, 64), 7))
        for _ in range(1200)
    ]
    assert 100 < len(set(_brute_force_components(fingerprints, 4).values())) < 1000
    _assert_components_match(spark, fingerprints, 4, block_size=64)


def test_finds_chain_and_star_components_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1300))]
    roots = dict(
        connected_components(
            create_local_dataframe(session, edges, EDGE_SCHEMA)
        ).collect()
    )
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [5000, *range(1000, 1300)], 1000
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicates(no_docs).isEmpty()
