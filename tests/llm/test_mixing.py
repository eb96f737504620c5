"""Test mixing against a sequential earliest-deadline-first schedule and its prefix lag bound."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_columns_preserved, documents
from tests.support import frame, physical_plan
from wearcast.llm import pfair
from wearcast.llm.mixing import Weights, capped_weights, mix_sources
from wearcast.llm.pfair import pfair_order

SCHEMA = "doc_id bigint, text string, source string"
SCHEDULE_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


def _create_corpus(spark, sizes: dict):
    sources = [source for source, n_rows in sizes.items() for _ in range(n_rows)]
    return documents(
        spark, [(n, "", source) for n, source in enumerate(sources)], SCHEMA
    )


def _collect_mixed_rows(docs, weights, block_rows: int) -> pd.DataFrame:
    rows = frame(
        mix_sources(docs, weights, block_rows).select(
            "doc_id", "source", *SCHEDULE_COLUMNS
        )
    )
    rows = rows.sort_values("position", ignore_index=True)
    assert rows.position[rows.selected].tolist() == list(range(rows.selected.sum()))
    return rows


def _expected_pfair_order(shares: list[int], n_slots: int) -> list[int]:
    weights = {
        lane: Fraction(share, sum(shares)) for lane, share in enumerate(shares) if share
    }
    order, slot_counts = [], Counter()
    for slot in range(n_slots):
        released = [
            n for n, w in weights.items() if math.floor(slot_counts[n] / w) <= slot
        ]
        order.append(
            min(released, key=lambda n: math.ceil((slot_counts[n] + 1) / weights[n]))
        )
        slot_counts[order[-1]] += 1
    return order


def _collect_pfair_order(
    spark, shares: list[int], n_slots: int, frame_slots: int
) -> list[int]:
    slots = frame(pfair_order(spark, shares, n_slots, frame_slots)).sort_values("slot")
    assert slots.slot.tolist() == list(range(n_slots))
    assert slots.turn.tolist() == slots.groupby("lane").cumcount().tolist()
    return slots.lane.tolist()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 25), min_size=1, max_size=8).filter(any), st.integers(1, 9)
)
def test_repeated_cycle_matches_reference_with_lag_below_one_block(
    spark, shares, frame_slots
):
    order = _collect_pfair_order(spark, shares, sum(shares), frame_slots)
    assert order * 2 == _expected_pfair_order(shares, 2 * len(order))
    for lane, share in enumerate(shares):
        lag = np.cumsum(np.equal(order, lane) * len(order) - share)
        assert np.abs(lag).max() < len(order)


@pytest.mark.parametrize(
    "shares",
    [
        [7919, 13, 0, 4001, 17, 977, 977, 31],
        [50_021, *range(101, 400, 7)],
        [4 * 10**17 + 1, 3 * 10**17, 10**16 - 1],
    ],
)
def test_independently_computed_frames_match_sequential_schedule(spark, shares):
    assert _collect_pfair_order(spark, shares, 6000, 64) == _expected_pfair_order(
        shares, 6000
    )
    plan = physical_plan(pfair_order(spark, shares, 6000))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


@pytest.mark.parametrize("longest_run_up", [0, 10**6])
@pytest.mark.parametrize(
    ("shares", "members"),
    [
        ([701, 1, 0, 33, 2], [1, 1, 1, 1, 1]),
        ([3, 40, 1, 7, 12], [25, 2, 60, 9, 1]),
        ([5], [7]),
    ],
)
def test_lane_members_are_scheduled_like_separate_lanes(
    spark, monkeypatch, shares, members, longest_run_up
):
    monkeypatch.setattr(pfair, "LONGEST_RUN_UP", longest_run_up)
    slots = frame(pfair_order(spark, shares, 1000, 4, members)).sort_values("slot")
    sizes = np.array(members)
    member_order = (sizes.cumsum() - sizes)[slots.lane] + slots.turn % sizes[slots.lane]
    assert member_order.tolist() == _expected_pfair_order(
        np.repeat(shares, members).tolist(), 1000
    )


def test_large_integer_weights_are_exact_and_drop_no_rows(spark):
    sizes = {"a": 30_011, "b": 20_003, "c": 61}
    rows = _collect_mixed_rows(_create_corpus(spark, sizes), Weights(sizes), 1)
    assert rows.selected.all()
    for source, n_rows in sizes.items():
        lag = np.cumsum((rows.source == source) * len(rows) - n_rows)
        assert lag.abs().max() < len(rows)


def test_cycle_much_longer_than_corpus_is_only_partially_computed(spark):
    weights = Weights({"a": 10**15 + 1, "b": 2 * 10**15})
    rows = _collect_mixed_rows(_create_corpus(spark, {"a": 50, "b": 300}), weights, 1)
    assert (
        rows.position.notna().all() and (rows.source[rows.selected] == "a").sum() == 50
    )


def test_selection_only_query_prunes_cycle_join(spark):
    mixed_df = mix_sources(
        _create_corpus(spark, {"a": 10, "b": 30}), Weights({"a": 1, "b": 1})
    )
    assert "slot_in_cycle" in physical_plan(mixed_df)
    assert "slot_in_cycle" not in physical_plan(
        mixed_df.where("selected").select("doc_id", "text")
    )


def test_blocks_follow_schedule_until_a_source_is_exhausted(spark):
    docs = _create_corpus(spark, {"books": 100, "code": 300, "web": 2000})
    weights = Weights({"web": 0.5, "code": 0.3, "books": 0.2})
    rows = _collect_mixed_rows(docs, weights, 3)
    mix = rows[rows.selected]
    order = [
        ("books", "code", "web")[lane]
        for lane in _expected_pfair_order([2, 3, 5], len(mix) // 3 + 1)
    ]
    assert mix.source.tolist() == np.repeat(order, 3)[: len(mix)].tolist()
    assert (
        (mix.source == "books").sum() == 100
        and len(rows) == 2400
        and rows.position.is_unique
    )
    assert ((rows.release <= rows.slot) & (rows.slot < rows.deadline)).all()
    assert not mix.doc_id[mix.source == "web"].is_monotonic_increasing
    assert rows.equals(_collect_mixed_rows(docs.repartition(7), weights, 3))


def test_excludes_unweighted_and_missing_sources_from_schedule(spark):
    docs = _create_corpus(spark, {"a": 10, "b": 30, "unnamed": 5, None: 5})
    rows = _collect_mixed_rows(docs, Weights({"a": 1, "b": 3, "absent": 4}), 1)
    assert rows.source[rows.selected].value_counts().to_dict() == {"a": 10, "b": 30}
    assert rows.position.isna().sum() == 10 and set(rows.target_share) == {
        0,
        0.25,
        0.75,
    }


def test_capped_weights_downsample_large_source_and_keep_small_sources(spark):
    docs = _create_corpus(spark, {"hot": 2400, "a": 400, "b": 199, None: 1})
    weights = capped_weights(docs, block_rows=1)
    assert dict(weights.collect()) == {"hot": 750, "a": 400, "b": 199, None: 1}
    selected = (
        _collect_mixed_rows(docs, weights, 1).query("selected").source.fillna("none")
    )
    assert selected.value_counts().to_dict() == {
        "hot": 750,
        "a": 400,
        "b": 199,
        "none": 1,
    }


@pytest.mark.parametrize("hot", [{"hot": 11_000}, {}])
def test_many_small_sources_keep_all_rows_and_meet_deadlines(spark, hot):
    small_sources = {f"site {n}": 1 + n % 5 if hot else 5 for n in range(2500)}
    docs = _create_corpus(spark, small_sources | hot)
    rows = _collect_mixed_rows(docs, capped_weights(docs), 2)
    mix = rows[rows.selected]
    expected = small_sources | dict.fromkeys(hot, 8)
    assert mix.source.value_counts().to_dict() == expected and rows.position.is_unique

    shares = {source: math.ceil(n_rows / 2) for source, n_rows in expected.items()}
    share = rows.source.map(shares)
    period = sum(shares.values())
    assert mix.slot.unique().tolist() == list(range(period))
    assert (rows.block == rows.groupby("source").cumcount() // 2).all()
    assert (rows.release == rows.block * period // share).all()
    assert (rows.deadline == -(-(rows.block + 1) * period // share)).all()
    assert ((rows.release <= rows.slot) & (rows.slot < rows.deadline)).all()


def test_weights_table_is_capped_at_source_row_counts(spark):
    docs = _create_corpus(spark, {"a": 10, "b": 3, "none wanted": 4, "unlisted": 5})
    target_counts = [("a", 5), ("b", 9), ("none wanted", 0), ("absent", 4)]
    weights = spark.createDataFrame(target_counts, "source string, weight bigint")
    rows = _collect_mixed_rows(docs, weights, 2)
    assert rows.source[rows.selected].value_counts().to_dict() == {"a": 5, "b": 3}
    assert rows.position.isna().sum() == 9 and rows.position.dropna().is_unique
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, weights.selectExpr("source", "weight / 18 AS weight"))


def test_edge_cases_get_unique_positions_without_python_udfs(odd_docs, odd_rows):
    docs = odd_docs.selectExpr("*", "string(nullif(doc_id % 3, 0)) AS source")
    weights = capped_weights(docs)
    assert _collect_mixed_rows(docs, weights, 2).position.nunique() == len(odd_rows)
    mixed_df = mix_sources(docs, weights)
    assert_columns_preserved(mixed_df, "slot", "position")
    assert not any(
        keyword in physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, capped_weights(no_docs)).isEmpty()


@pytest.mark.parametrize(
    "weights", [Weights({}), Weights({"a": -1, "b": 2}), Weights({"a": 1e-9, "b": 1})]
)
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(no_docs, weights)
