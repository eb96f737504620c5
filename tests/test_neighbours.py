"""Test nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, brute_force_neighbours, frame, stack_vectors
from wearcast.kernels.vectors import to_vectors
from wearcast.operators import joins, neighbours
from wearcast.plans import preparation


def _make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    gaussian = rng.normal(size=(3000, 6))
    return {
        "categories": np.hstack([gaussian, np.eye(4)[rng.integers(4, size=3000)]]),
        "a third are copies": np.vstack(
            [gaussian[:1000], np.tile(gaussian[0], (500, 1))]
        ),
        "ties on a grid": rng.integers(5, size=(2000, 4)).astype(float),
        "spikes": gaussian * np.where(rng.random(gaussian.shape) < 0.01, 1e6, 1),
        "fewer than k": gaussian[:3],
        "alone": gaussian[:1],
    }


def _assert_matches_brute_force(spark, points: np.ndarray) -> None:
    ids = np.random.default_rng(6).permutation(len(points)) * 3 - 100
    df = spark.createDataFrame(
        pa.table({"reading_id": ids, "features": to_vectors(points)})
    )
    expected = pa.Table.from_pandas(brute_force_neighbours(ids, points))
    assert_same_rows(neighbours.nearest_neighbours(df), expected)


@pytest.mark.parametrize("cloud", _make_point_clouds())
def test_search_is_exact(spark, cloud):
    _assert_matches_brute_force(spark, _make_point_clouds()[cloud])


@pytest.mark.parametrize("cloud", ["categories", "ties on a grid"])
def test_search_is_exact_when_regions_exceed_max_cell_rows(spark, monkeypatch, cloud):
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 500)
    _assert_matches_brute_force(spark, _make_point_clouds()[cloud])


def _visits_per_point(spark, n_points: int, n_features: int, effort):
    points = to_vectors(np.random.default_rng(7).random((n_points, n_features)))
    df = spark.createDataFrame(pa.table({"id": range(n_points), "features": points}))
    visits = frame(neighbours._assign_search_cells(df, n_points, n_features, 5, effort))
    assert (visits.cell == visits.home).groupby(
        visits.cell
    ).sum().max() <= neighbours.MAX_CELL_ROWS
    return visits.id.value_counts()


def test_visits_per_point_stay_stable_as_data_grows_at_max_regions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_REGIONS", 1)
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 4000)
    small, large = (
        _visits_per_point(spark, n, 3, neighbours.EXACT).mean() for n in (5000, 50_000)
    )
    assert 1 < small and large < 1.2 * small


def test_approximate_search_visits_a_bounded_number_of_cells(spark):
    visits = _visits_per_point(spark, 20_000, 16, neighbours.APPROXIMATE)
    assert visits.max() == neighbours.APPROXIMATE.max_boxes


def test_search_is_exact_when_duplicates_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    _assert_matches_brute_force(spark, _make_point_clouds()["a third are copies"])


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_approximate_search_has_exact_distances_and_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = preparation.preprocess_features(spark, data_dir)
    minority = frame(vectors.where("split = 'train' AND label = 1")).set_index(
        "reading_id"
    )
    exact = brute_force_neighbours(
        minority.index.to_numpy(), stack_vectors(minority.features)
    )
    approx = frame(preparation.minority_neighbours_approx(spark, data_dir))

    assert approx.groupby("reading_id").neighbour_id.nunique().tolist() == [5] * len(
        minority
    )
    assert (approx.reading_id != approx.neighbour_id).all()
    queries, matches = (
        stack_vectors(minority.features[ids])
        for ids in (approx.reading_id, approx.neighbour_id)
    )
    assert np.allclose(approx.distance, np.linalg.norm(queries - matches, axis=1))
    kth_distance = approx.reading_id.map(exact.groupby("reading_id").distance.max())
    assert (approx.distance > kth_distance + 1e-12).mean() < 0.05
