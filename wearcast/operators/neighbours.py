"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

1. Duplicate vectors are capped at their k + 1 lowest ids, since further duplicates can never be
   selected as neighbours. This prevents heavily duplicated vectors from overloading a task.
2. A k-d tree, built on a bounded sample, partitions the space into regions with similar row counts.
   Each region is one cell, unless it is too large for a task and is split by its own tree.
3. Each point searches its own cell. The k-th distance there is an upper bound on the true one.
4. The point is shuffled as a query only to cells whose bounding box is within that radius. Only the
   regions, whose count is bounded, are broadcast; a split region forwards queries to its cells.
5. Each cell returns candidates for its queries, and a window keeps the k nearest per point.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.columns import READING_ID
from wearcast.functions.randomness import DEFAULT_SEED, random_fraction
from wearcast.functions.trees import BroadcastTrees
from wearcast.kernels.cells import (
    SearchBudget,
    forward_to_cells,
    search_at_home,
    search_for_visitors,
    settle_in_cells,
    build_kd_tree,
)
from wearcast.kernels.vectors import to_matrix
from wearcast.operators.joins import fits_broadcast, salted_join
from wearcast.runtime import materialize, create_local_dataframe

NEIGHBOURS = 5

# In high dimensions, the outer part of the search radius hits many boxes but holds few neighbours.
# Approximate search skips it and probes only the nearest few regions, and cells within each.
EXACT = SearchBudget(reach=1.0, max_boxes=None)
APPROXIMATE = SearchBudget(reach=0.75, max_boxes=6)

# The sample used to build the regions is capped at roughly MAX_REGIONS * SAMPLE_PER_CELL rows.
MAX_REGIONS = 8192
SAMPLE_PER_CELL = 64
MAX_CELL_ROWS = 1_000_000

# A region gets several times more queries than it has points, so chunks are smaller than cells.
_SHARES_PER_CELL = 8

_VISIT_SCHEMA = (
    "cell int, home int, id bigint, features array<double>, radius double, "
    "neighbours array<bigint>, distances array<double>"
)
_ANSWER_SCHEMA = "id bigint, neighbour_id bigint, distance double"
_RESULT_SCHEMA = "id bigint, neighbour_rank int, neighbour_id bigint, distance double"


def nearest_neighbours(
    df: DataFrame,
    k: int = NEIGHBOURS,
    *,
    exact: bool = True,
    id_column: str = READING_ID,
) -> DataFrame:
    """Find up to k nearest other rows for each row, by Euclidean distance over ``features``.

    Returns ``id_column``, ``neighbour_rank`` (1-based, ties broken by lower id), ``neighbour_id``
    and ``distance``. With ``exact=False`` a few neighbours may be replaced by slightly farther
    ones; reported distances are exact in both modes.
    """
    points = df.select(F.col(id_column).alias("id"), "features")
    # Leading with a hash means the sort rarely has to compare full vectors.
    duplicate_window = Window.partitionBy(F.xxhash64("features"), "features").orderBy(
        "id"
    )
    row_num = F.row_number().over(duplicate_window)
    capped_df = materialize(
        points.withColumn("copy_no", row_num).where(F.col("copy_no") <= k + 1)
    )
    n_points, n_hot_keys, width = capped_df.selectExpr(
        "count(*)", f"count_if(copy_no > {k})", "max(size(features))"
    ).first()
    if n_points == 0:
        result = create_local_dataframe(df.sparkSession, [], _RESULT_SCHEMA)
    else:
        # A point's own box plus k others is always enough to find k neighbours.
        max_boxes = max(APPROXIMATE.max_boxes, k + 1)
        effort = EXACT if exact else APPROXIMATE._replace(max_boxes=max_boxes)
        result = _search(capped_df.drop("copy_no"), n_points, width, k, effort)
    if n_hot_keys:
        excess_result = _neighbours_of_excess_duplicates(
            points, capped_df, k, n_hot_keys, width
        )
        result = result.unionByName(excess_result)
    return result.withColumnRenamed("id", id_column)


def _with_regions(points: DataFrame, n_points: int) -> tuple[DataFrame, int]:
    """Return the points with their region as ``cell``, and the region count.

    Larger regions mean fewer boundaries to search across.
    """
    n_regions = min(MAX_REGIONS, math.ceil(math.sqrt(n_points) / 20))
    in_sample = (
        random_fraction("cells", DEFAULT_SEED, "id")
        < n_regions * SAMPLE_PER_CELL / n_points
    )
    sample = points.where(in_sample).toArrow().sort_by("id")
    tree, leaves = build_kd_tree(to_matrix(sample["features"]), SAMPLE_PER_CELL)
    leaf_id = BroadcastTrees(points.sparkSession, tree).leaf_value_sum("features")
    return points.withColumn("cell", leaf_id.cast("int")), len(leaves)


def _bounding_boxes(points: DataFrame, width: int) -> DataFrame:
    """Return ``n_rows`` and the ``low`` and ``high`` box corners for each non-empty cell."""
    corners = (
        F.expr(
            f"array({', '.join(f'{agg_fn}(features[{i}])' for i in range(width))}) AS {name}"
        )
        for agg_fn, name in (("min", "low"), ("max", "high"))
    )
    return points.groupBy("cell").agg(F.count("*").alias("n_rows"), *corners)


def _apply_to_region_chunks(
    rows: DataFrame, reference: DataFrame, oversized: DataFrame, func: Callable
) -> DataFrame:
    """Apply ``func`` to task-sized chunks of each ``oversized`` region.

    Each chunk is cogrouped with all ``reference`` rows for its region.
    """
    n_chunks = F.ceil(F.col("n_rows") * _SHARES_PER_CELL / MAX_CELL_ROWS).cast("int")

    def with_chunk_id(df: DataFrame, chunk_id: Column) -> DataFrame:
        chunked = df.join(F.broadcast(oversized), "cell").select(
            *df.columns, chunk_id.alias("share")
        )
        # Both sides may share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        return chunked.toDF(*chunked.columns)

    chunks = with_chunk_id(rows, F.pmod(F.xxhash64("id"), n_chunks).cast("int"))
    replicated = with_chunk_id(reference, F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    grouped = chunks.groupBy("cell", "share").cogroup(
        replicated.groupBy("cell", "share")
    )
    return grouped.applyInArrow(
        lambda left, right: func(left, right), chunks.schema
    ).drop("share")


def _split_oversized_regions(
    points: DataFrame, oversized: DataFrame, n_regions: int
) -> DataFrame:
    """Reassign the points of each ``oversized`` region r to cells r, r + n_regions, and so on."""
    in_sample = (
        random_fraction("divide", DEFAULT_SEED, "id")
        < 2 * SAMPLE_PER_CELL / MAX_CELL_ROWS
    )
    assign_cells = partial(
        settle_in_cells, leaf_size=SAMPLE_PER_CELL, n_regions=n_regions
    )
    reassigned = _apply_to_region_chunks(
        points, points.where(in_sample), oversized, assign_cells
    )
    return materialize(
        points.join(F.broadcast(oversized), "cell", "left_anti").unionByName(reassigned)
    )


def _partition_by_cell(rows: DataFrame, n_points: int, *order: Column) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, 10 * n_points // MAX_CELL_ROWS)
    return rows.repartitionById(n_partitions, "cell").sortWithinPartitions(
        "cell", *order
    )


def _assign_search_cells(
    points: DataFrame, n_points: int, width: int, k: int, effort: SearchBudget
) -> DataFrame:
    """Return each point once for its own ``cell`` and once per other cell it must query."""
    spark = points.sparkSession
    assigned, n_regions = _with_regions(points, n_points)
    regions = _bounding_boxes(assigned, width).toArrow().sort_by("cell")
    region_ids = regions["cell"].to_numpy()
    sizes = regions["n_rows"].to_numpy()
    is_oversized = sizes > MAX_CELL_ROWS
    region_index = (
        region_ids,
        is_oversized,
        to_matrix(regions["low"]),
        to_matrix(regions["high"]),
    )
    broadcast_index = spark.sparkContext.broadcast(region_index)
    search = partial(search_at_home, regions=broadcast_index, k=k, effort=effort)
    if not is_oversized.any():
        return _partition_by_cell(assigned, n_points).mapInArrow(search, _VISIT_SCHEMA)

    oversized = create_local_dataframe(
        spark,
        zip(region_ids[is_oversized], sizes[is_oversized]),
        "cell int, n_rows bigint",
    )
    assigned = _split_oversized_regions(assigned, oversized, n_regions)
    queries = materialize(
        _partition_by_cell(assigned, n_points).mapInArrow(search, _VISIT_SCHEMA)
    )
    boxes = _bounding_boxes(assigned, width).selectExpr(
        f"cell % {n_regions} AS cell", "cell AS box", "low", "high"
    )
    should_forward = F.isnotnull("radius") & F.col("cell").isin(
        region_ids[is_oversized].tolist()
    )
    forward = partial(forward_to_cells, effort=effort)
    forwarded = _apply_to_region_chunks(
        queries.where(should_forward), boxes, oversized, forward
    )
    return queries.where(~should_forward).unionByName(forwarded)


def _search(
    points: DataFrame, n_points: int, width: int, k: int, effort: SearchBudget
) -> DataFrame:
    queries = _assign_search_cells(points, n_points, width, k, effort)
    candidates = _partition_by_cell(
        queries, n_points, F.isnotnull("radius")
    ).mapInArrow(partial(search_for_visitors, k=k, reach=effort.reach), _ANSWER_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    ranked = candidates.select(
        "id", rank.alias("neighbour_rank"), "neighbour_id", "distance"
    )
    return ranked.where(F.col("neighbour_rank") <= k)


def _neighbours_of_excess_duplicates(
    points: DataFrame, capped_df: DataFrame, k: int, n_hot_keys: int, width: int
) -> DataFrame:
    """Assign each dropped duplicate the k lowest ids with the same vector as its neighbours."""
    hot_keys = (
        capped_df.groupBy("features")
        .agg(F.sort_array(F.collect_list("id")).alias("kept"))
        .where(F.size("kept") > k)
    )
    if fits_broadcast(hot_keys, n_hot_keys, width + k):
        duplicates = points.join(F.broadcast(hot_keys), "features")
    else:
        duplicates = salted_join(points, hot_keys, ["features"], spread_by=["id"])
    return (
        duplicates.where(F.col("id") > F.array_max("kept"))
        .select(
            "id", F.posexplode(F.slice("kept", 1, k)).alias("place", "neighbour_id")
        )
        .selectExpr(
            "id", "place + 1 AS neighbour_rank", "neighbour_id", "0D AS distance"
        )
    )
