"""Test exact and approximate quantiles against an in-memory reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import frame, source
from wearcast.columns import SENSORS
from wearcast.operators.quantiles import OrderStatistics
from wearcast.operators.series import by_sensor
from wearcast.plans.exploration import sensor_quartiles_approx

QUANTILE_LEVELS = [0, 0.1, 0.25, 0.5, 0.75, 1]


def _build_order_statistics(spark, **columns) -> OrderStatistics:
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return OrderStatistics(by_sensor(df, list(columns)))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e150, 1e150), min_size=1, max_size=60))
def test_quantiles_match_numpy_for_arbitrary_doubles(spark, values):
    actual = _build_order_statistics(spark, x=values).quantiles(QUANTILE_LEVELS)
    assert actual["x",] == pytest.approx(
        np.quantile(values, QUANTILE_LEVELS), rel=1e-12
    )


def test_order_statistics_are_exact_for_values_clustered_in_one_bin(spark):
    rng, n = np.random.default_rng(1), 40_000
    columns = {
        "crowded": 1 + rng.random(n) ** 20 * 1e-4,
        "one_hot_value": np.where(rng.random(n) < 0.6, 7.0, rng.normal(7, 1e-9, n)),
        "around_zero": rng.choice([-1, 0, 1], n) * 10.0 ** rng.uniform(-320, 100, n),
    }
    ranks = [0, 1, n // 3, n // 2, n - 1]
    actual = _build_order_statistics(spark, **columns).at_ranks(
        {(name,): ranks for name in columns}
    )
    for name, values in columns.items():
        assert [actual[(name,), rank] for rank in ranks] == np.sort(values)[
            ranks
        ].tolist()


def test_order_statistics_preserve_bigint_precision(spark):
    values = [-(2**63), *range(2**63 - 20_000, 2**63)]
    actual = _build_order_statistics(spark, key=values).at_ranks(
        {("key",): [0, 12_345]}
    )
    assert list(actual.values()) == [values[0], values[12_345]]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    values = 1e9 + np.random.default_rng(2).normal(size=500)
    summary = _build_order_statistics(spark, x=values).summaries()["x",]
    assert summary.std == pytest.approx(values.std(ddof=1), rel=1e-6)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "bare_data"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = source(data_dir)
    estimates = frame(sensor_quartiles_approx(spark, data_dir))
    assert set(estimates.sensor) == {
        name for name in SENSORS if readings[name].notna().any()
    }
    for row in estimates.itertuples():
        values = readings[row.sensor].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for level, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (level + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (level - 0.001) * row.n - 1
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.n_outliers == (~values.between(row.low_fence, row.high_fence)).sum()
