"""A random forest stored as a table with one row per tree, like ``served_trees``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions.trees import BroadcastTrees
from wearcast.kernels.trees import Trees
from wearcast.operators.importance import Scorer
from wearcast.runtime import materialize
from wearcast.sources.outputs import (
    MissingArtifactError,
    read_json,
    read_required_parquet,
    write_json,
    write_table,
)

# Target nodes per broadcast chunk, at 32 bytes each. A chunk may exceed this by at most one tree.
CHUNK_NODES = 2**21


class ForestTable(Scorer):
    """Scores feature vectors by averaging leaf probabilities across trees, without a shuffle.

    The trees are broadcast in chunks of bounded size. Chunks are applied sequentially, so no
    process holds more than one at a time, regardless of the forest's size.
    """

    def __init__(
        self,
        trees: DataFrame,
        feature_names: Sequence[str],
        chunk_nodes: int = CHUNK_NODES,
    ):
        self.trees = trees
        self._feature_names = list(feature_names)
        node_offset = F.sum("n_nodes").over(Window.orderBy("tree_id")) - F.col(
            "n_nodes"
        )
        chunks = sorted(
            trees.select("tree_id", F.size("nodes").alias("n_nodes"))
            .withColumn("chunk", F.floor(node_offset / chunk_nodes))
            .groupBy("chunk")
            .agg(F.min("tree_id"), F.max("tree_id"), F.count("*"))
            .collect()
        )
        self.n_trees = sum(n_trees for *_, n_trees in chunks)
        if not self.n_trees:
            raise MissingArtifactError("the forest has no trees")
        self._chunks = [self._broadcast(first, last) for _, first, last, _ in chunks]

    def _broadcast(self, first_tree: int, last_tree: int) -> BroadcastTrees:
        chunk_df = self.trees.where(F.col("tree_id").between(first_tree, last_tree))
        return BroadcastTrees(
            chunk_df.sparkSession,
            _flatten_trees(chunk_df.toArrow(), self._feature_names),
        )

    def _with_leaf_sum(
        self,
        df: DataFrame,
        score_chunk: Callable[[BroadcastTrees], Column],
        add: Callable[[Column, Column], Column],
    ) -> DataFrame:
        first_chunk, *remaining_chunks = self._chunks
        df = df.withColumn("leaf_sum", score_chunk(first_chunk))
        for chunk in remaining_chunks:
            df = materialize(df).withColumn(
                "leaf_sum", add(F.col("leaf_sum"), score_chunk(chunk))
            )
        return df

    def score(self, df: DataFrame) -> DataFrame:
        """Add a failure ``probability`` column computed from ``features``."""
        sums_df = self._with_leaf_sum(
            df, lambda trees: trees.leaf_value_sum("features"), _add
        )
        return sums_df.withColumn("probability", F.col("leaf_sum") / self.n_trees).drop(
            "leaf_sum"
        )

    def score_swaps(self, pairs_df: DataFrame) -> DataFrame:
        """Score feature swaps, passing each pair to the trees once instead of once per slot."""
        sums_df = self._with_leaf_sum(
            pairs_df,
            lambda trees: trees.swapped_values("features", "donor"),
            lambda acc, chunk_sums: F.zip_with(acc, chunk_sums, _add),
        )
        # A non-outer explode would check for empty arrays first, evaluating the trees twice.
        exploded = F.posexplode_outer("leaf_sum").alias("slot", "probability")
        changed_df = sums_df.select(*pairs_df.columns, exploded).where(
            ~F.isnan("probability")
        )
        return changed_df.withColumn("probability", F.col("probability") / self.n_trees)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``trees`` table and the ordered feature names into ``folder``."""
        write_table(self.trees, f"{folder}/trees")
        write_json(spark, f"{folder}/feature_names.json", self._feature_names)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForestTable:
        """Load a forest written by ``save``."""
        trees_df = read_required_parquet(spark, f"{folder}/trees", "the saved trees")
        return cls(trees_df, read_json(spark, f"{folder}/feature_names.json"))


def _add(one: Column, other: Column) -> Column:
    return one + other


def _flatten_trees(trees: pa.Table, feature_names: list[str]) -> Trees:
    """Concatenate the nodes of all trees into flat arrays, ordered by tree ID."""
    nodes_by_tree = trees.sort_by("tree_id")["nodes"].combine_chunks()
    node_counts = nodes_by_tree.value_lengths().to_numpy()
    roots = node_counts.cumsum() - node_counts
    nodes = nodes_by_tree.flatten()
    slots = pc.index_in(nodes.field("feature"), pa.array(feature_names, pa.string()))
    if slots.null_count != nodes.field("feature").null_count:
        raise MissingArtifactError(
            "the forest splits on a feature that is not among its inputs"
        )
    is_leaf = slots.is_null().to_numpy(zero_copy_only=False)

    def get_children(field_name: str) -> np.ndarray:
        local_idx = nodes.field(field_name).fill_null(0).to_numpy()
        return np.where(
            is_leaf, np.arange(len(nodes)), local_idx + roots.repeat(node_counts)
        )

    value = pc.if_else(
        is_leaf, nodes.field("probability"), nodes.field("cut")
    ).to_numpy()
    feature_idx = slots.fill_null(0).to_numpy()
    return Trees.from_nodes(
        roots, feature_idx, value, get_children("low_child"), get_children("high_child")
    )
