"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.runtime import materialize

EDGE_SCHEMA = "high bigint, low bigint"


def star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with an edge from every other node to its smallest."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        star_edges(batch["high"].to_numpy(), batch["low"].to_numpy())
        for batch in batches
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's parent: the minimum of the node and its neighbours.

    The ``settled`` column marks nodes that are the root or a leaf of a star.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, parent)")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"),
        F.expr("min(parent) = node OR count(*) = 1").alias("settled"),
    )


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node to its grandparent and remap all other edges to their endpoints' parents."""
    for endpoint in ("high", "low"):
        parent_lookup = parents.selectExpr(
            f"node AS {endpoint}", f"parent AS {endpoint}_parent"
        )
        edges = edges.join(parent_lookup.hint("merge"), endpoint)
    return (
        edges.selectExpr(
            "if(low = high_parent, high, high_parent) AS moved", "low_parent"
        )
        .where("moved != low_parent")
        .selectExpr(
            "greatest(moved, low_parent) AS high", "least(moved, low_parent) AS low"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``high``, ``low``) edges to ``root``, its component's minimum.

    Each iteration halves the depth of every tree without adding edges, so the trees quickly
    converge to stars. A high-degree node can skew the data, but it is partially aggregated, and its
    edges only go through a rebalance and joins of two materialized tables, where adaptive query
    execution splits oversized partitions.
    """
    while True:
        rebalanced = edges.hint("rebalance", "low").sortWithinPartitions("low")
        edges = materialize(rebalanced.mapInArrow(_contract_batches, EDGE_SCHEMA))
        parents = materialize(_find_parents(edges))
        if parents.where("NOT settled").isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        edges = _relink_to_parents(edges, parents)
