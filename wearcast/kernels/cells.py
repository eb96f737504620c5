"""Nearest-neighbour search inside one cell of feature space (see ``operators.neighbours``)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from wearcast.kernels.trees import Trees
from wearcast.kernels.vectors import to_matrix, to_vectors

BLOCK_ROWS = 384
QUERY_ROWS = 8192
SPLIT_SAMPLE_ROWS = 256

# Relative tolerance for rounding error, so a neighbour exactly on a boundary is never pruned.
DISTANCE_TOLERANCE = 1e-10


class SearchBudget(NamedTuple):
    """Per-query limits: the fraction of the radius to search and the box count (None for all)."""

    reach: float
    max_boxes: int | None


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the axis and threshold of a balanced split with few points near the boundary.

    Searches rarely cross such a split. A one-hot feature, with its gap between 0 and 1, is
    therefore preferred to a numeric one with a larger spread. Returns None if all points are equal.
    """
    ordered = np.sort(points, axis=0)
    n_left = np.arange(1, len(points))[:, None]
    min_child_size = np.minimum(n_left, len(points) - n_left) * (
        np.diff(ordered, axis=0) > 0
    )
    split_idx = min_child_size.argmax(axis=0)
    axes = np.arange(points.shape[1])
    left_max = ordered[split_idx, axes]
    right_min = ordered[split_idx + 1, axes]
    margins = np.where(ordered <= left_max, right_min - ordered, ordered - left_max)
    scores = np.quantile(margins, 0.2, axis=0) * np.sqrt(min_child_size.max(axis=0))
    axis = scores.argmax()
    return (axis, left_max[axis]) if scores[axis] > 0 else None


def build_kd_tree(points: np.ndarray, leaf_size: int) -> tuple[Trees, list[np.ndarray]]:
    """Return a k-d tree with leaf indices as its leaf values, and the row indices in each leaf."""
    nodes: list[tuple | None] = [None]
    leaves: list[np.ndarray] = []
    pending = [(0, np.arange(len(points)))]
    while pending:
        node, rows = pending.pop()
        stride = max(1, len(rows) // SPLIT_SAMPLE_ROWS)
        split = (
            _find_best_split(points[rows[::stride]]) if len(rows) > leaf_size else None
        )
        if split is None:
            nodes[node] = (0, len(leaves), node, node)
            leaves.append(rows)
            continue
        axis, threshold = split
        goes_left = points[rows, axis] <= threshold
        left, right = len(nodes), len(nodes) + 1
        nodes[node] = (axis, threshold, left, right)
        nodes += [None, None]
        pending += [(right, rows[~goes_left]), (left, rows[goes_left])]
    return Trees.from_nodes([0], *zip(*nodes)), leaves


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def boxes_within_radius(
    low: np.ndarray,
    high: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    reach: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bounding box's index with the query rows within ``reach * radius`` of it.

    Boxes are in tree order, so contiguous ranges can be pruned at once. The caller may shrink
    ``radius`` in place between iterations.
    """
    pending = [(0, len(low), np.arange(len(queries)))]
    while pending:
        start, end, rows = pending.pop()
        points = queries[rows]
        deltas = points - points.clip(
            low[start:end].min(axis=0), high[start:end].max(axis=0)
        )
        rows = rows[
            np.sqrt(_squared_norms(deltas))
            <= radius[rows] * (reach + DISTANCE_TOLERANCE)
        ]
        if len(rows) and end - start == 1:
            yield start, rows
        elif len(rows):
            middle = (start + end) // 2
            pending += [(middle, end, rows), (start, middle, rows)]


def boxes_to_visit(
    low: np.ndarray,
    high: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    effort: SearchBudget,
) -> np.ndarray:
    """Return a 2 x N array of (query, box) indices for the nearest boxes within the budget."""
    matches = boxes_within_radius(low, high, queries, radius, effort.reach)
    pairs = [np.stack([rows, np.full(len(rows), box)]) for box, rows in matches]
    rows, boxes = pairs = np.hstack([np.empty((2, 0), np.intp), *pairs])
    if effort.max_boxes is None:
        return pairs
    sq_distances = _squared_norms(
        queries[rows] - queries[rows].clip(low[boxes], high[boxes])
    )
    order = np.lexsort((sq_distances, rows))
    rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return pairs[:, order[rank < effort.max_boxes]]


def settle_in_cells(
    points: pa.Table, sample: pa.Table, leaf_size: int, n_regions: int
) -> pa.Table:
    """Assign points in a region to cells, using a k-d tree built from the region's sample."""
    if not (len(points) and len(sample)):
        return points
    tree, _ = build_kd_tree(to_matrix(sample.sort_by("id")["features"]), leaf_size)
    leaf_ids = tree.leaf_value_sum(to_matrix(points["features"])).astype(np.int32)
    cell_ids = pa.array(points["cell"].to_numpy() + leaf_ids * n_regions)
    return points.drop_columns("cell").append_column("cell", cell_ids)


def forward_to_cells(
    visitors: pa.Table, boxes: pa.Table, effort: SearchBudget
) -> pa.Table:
    """Route a region's incoming queries to its cells, excluding each query's home cell."""
    if not len(visitors):
        return visitors
    boxes = boxes.sort_by("box")
    bounds = (to_matrix(boxes["low"]), to_matrix(boxes["high"]))
    points = to_matrix(visitors["features"])
    radius = visitors["radius"].to_numpy()
    rows, box_idx = boxes_to_visit(*bounds, points, radius, effort)
    cells = boxes["box"].to_numpy()[box_idx]
    is_remote = cells != visitors["home"].to_numpy()[rows]
    return (
        visitors.take(rows[is_remote])
        .drop_columns("cell")
        .append_column("cell", [cells[is_remote]])
    )


class Cell:
    """A spatial index of one cell's points, grouped into compact blocks that a search can prune."""

    def __init__(self, table: pa.Table, k: int, reach: float):
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        self.points = to_matrix(table["features"])
        self.k, self.reach = k, reach
        _, self.blocks = build_kd_tree(self.points, BLOCK_ROWS)
        self.low = np.array([self.points[block].min(axis=0) for block in self.blocks])
        self.high = np.array([self.points[block].max(axis=0) for block in self.blocks])

    def _screen(self, queries: np.ndarray, block: np.ndarray, radius: np.ndarray):
        """Return the candidate (query, block member) pairs and the tightened search radii."""
        origin = self.points[block[0]]
        queries = queries - origin
        members = self.points[block] - origin
        query_norms = _squared_norms(queries)
        member_norms = _squared_norms(members)
        # Squared distances minus the query's squared norm, computed with one matrix product.
        partial_dist = queries @ (-2 * members.T)
        partial_dist += member_norms
        tolerance = DISTANCE_TOLERANCE * (query_norms + member_norms.max())
        limit = radius * radius - query_norms + tolerance
        rows, cols = np.divmod(
            np.flatnonzero(partial_dist <= limit[:, None]), len(block)
        )
        # A query may match itself, so keep the k + 1 nearest candidates.
        rows_over_k = np.flatnonzero(np.bincount(rows) > self.k)
        if len(rows_over_k):
            kth = np.partition(partial_dist[rows_over_k], self.k, axis=1)[:, self.k]
            limit[rows_over_k] = kth + tolerance[rows_over_k]
            radius[rows_over_k] = np.sqrt(limit[rows_over_k] + query_norms[rows_over_k])
        in_range = partial_dist[rows, cols] <= limit[rows]
        return (rows[in_range], cols[in_range]), radius

    def nearest(self, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray):
        """Find each query's k nearest neighbours within ``radius``, excluding self-matches.

        Returns arrays of query rows, neighbour ids and distances.
        """
        radius = radius.copy()
        pairs = [np.empty((2, 0), np.intp)]
        for block_id, rows in boxes_within_radius(
            self.low, self.high, queries, radius, self.reach
        ):
            block = self.blocks[block_id]
            (query_idx, match_idx), radius[rows] = self._screen(
                queries[rows], block, radius[rows]
            )
            pairs.append(np.stack([rows[query_idx], block[match_idx]]))
        pairs = np.hstack(pairs)
        rows, match_idx = pairs[:, ids[pairs[0]] != self.ids[pairs[1]]]
        distance = np.sqrt(
            np.square(queries[rows] - self.points[match_idx]).sum(axis=1)
        )
        order = np.lexsort((match_idx, distance, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[rank < self.k]
        return rows[top_k], self.ids[match_idx[top_k]], distance[top_k]

    def nearest_fellows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the neighbour ids and distances of each point, searching only this cell."""
        radius = np.full(len(self.ids), np.inf)
        for block in self.blocks:
            _, radius[block] = self._screen(self.points[block], block, radius[block])
        shape = (len(self.ids), min(self.k, len(self.ids) - 1))
        neighbours = np.empty(shape, np.int64)
        distances = np.empty(shape)
        rows_by_block = np.concatenate(self.blocks)
        for chunk in np.split(
            rows_by_block, range(QUERY_ROWS, len(rows_by_block), QUERY_ROWS)
        ):
            _, *matches = self.nearest(
                self.ids[chunk], self.points[chunk], radius[chunk]
            )
            neighbours[chunk], distances[chunk] = (
                a.reshape(len(chunk), shape[1]) for a in matches
            )
        return neighbours, distances


def _group_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by cell id. The batches must already be sorted by cell."""

    def iter_cell_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield batch.slice(start, end - start)

    return groupby(
        iter_cell_batches(), lambda cell_batch: cell_batch["cell"][0].as_py()
    )


def search_at_home(
    batches: Iterator[pa.RecordBatch], regions: Broadcast, k: int, effort: SearchBudget
) -> Iterator[pa.RecordBatch]:
    """Find each point's neighbours in its home cell and route it as a query to regions in range.

    A local row holds the neighbours from the home cell and a null ``radius``. A remote query row
    holds the radius within which any closer neighbour must lie. A region's id is that of its
    first cell.
    """
    region_ids, is_subdivided, low, high = regions.value
    for cell_id, cell_batches in _group_by_cell(batches):
        cell = Cell(pa.Table.from_batches(cell_batches), k, effort.reach)
        neighbours, distances = cell.nearest_fellows()
        radius = (
            distances[:, -1] if len(cell.ids) > k else np.full(len(cell.ids), np.inf)
        )
        rows_by_block = np.concatenate(cell.blocks)
        for chunk in np.split(
            rows_by_block, range(QUERY_ROWS, len(rows_by_block), QUERY_ROWS)
        ):
            query_idx, box = boxes_to_visit(
                low, high, cell.points[chunk], radius[chunk], effort
            )
            is_remote = is_subdivided[box] | (region_ids[box] != cell_id)
            routes = (
                (chunk, cell_id, True),
                (chunk[query_idx[is_remote]], region_ids[box[is_remote]], False),
            )
            for rows, destination, is_local in routes:
                n_neighbours = k if is_local else 0
                yield pa.record_batch(
                    {
                        "cell": np.full(len(rows), destination, np.int32),
                        "home": np.full(len(rows), cell_id, np.int32),
                        "id": cell.ids[rows],
                        "features": to_vectors(cell.points[rows]),
                        "radius": pa.array(
                            radius[rows], mask=np.full(len(rows), is_local)
                        ),
                        "neighbours": to_vectors(neighbours[rows, :n_neighbours]),
                        "distances": to_vectors(distances[rows, :n_neighbours]),
                    }
                )


def search_for_visitors(
    batches: Iterator[pa.RecordBatch], k: int, reach: float
) -> Iterator[pa.RecordBatch]:
    """Yield all candidate neighbours for local points and remote queries.

    Each cell's local rows must precede its remote queries, which are streamed.
    """

    def make_candidate_batch(*columns) -> pa.RecordBatch:
        return pa.record_batch(list(columns), names=["id", "neighbour_id", "distance"])

    for _, cell_batches in _group_by_cell(batches):
        local_batches, cell = [], None
        for batch in cell_batches:
            n_local = batch["radius"].null_count
            local_rows = batch.slice(0, n_local)
            queries = batch.slice(n_local)
            if len(local_rows):
                local_batches.append(local_rows)
                neighbours = local_rows["neighbours"]
                distances = local_rows["distances"]
                ids = local_rows["id"].to_numpy().repeat(len(neighbours[0]))
                yield make_candidate_batch(
                    ids, neighbours.flatten(), distances.flatten()
                )
            if len(queries):
                cell = cell or Cell(pa.Table.from_batches(local_batches), k, reach)
                ids = queries["id"].to_numpy()
                radius = queries["radius"].to_numpy()
                rows, *matches = cell.nearest(
                    ids, to_matrix(queries["features"]), radius
                )
                yield make_candidate_batch(ids[rows], *matches)
