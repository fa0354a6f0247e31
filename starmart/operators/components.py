"""Connected components that scale to long paths and high-degree nodes.

Each iteration contracts edges within each partition, prunes leaf nodes, and applies the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), to the remaining graph. Both steps are a per-node minimum and a join, so the edges of a
high-degree node never need to be collected in one task. The graph shrinks with each iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import prepare_for_skew_join
from starmart.session import materialize, ship_library

BATCHES_PER_CONTRACTION = 200


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a key with an edge from each to the minimum node for that key."""
    roots_df = (
        df.groupBy(*key_cols)
        .agg(F.min(node_col).alias("root"), F.max(node_col).alias("greatest"))
        .filter("root < greatest")
    )
    joined_df = df.join(prepare_for_skew_join(roots_df), list(key_cols))
    return joined_df.selectExpr(f"{node_col} AS node", "root").filter("node > root")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root` (minimum node). Root nodes get no row.

    `edges_df` must have two bigint columns; edge direction is ignored.
    """
    stars_df = materialize(_contract_edges(edges_df.distinct()))
    endpoints_df = stars_df.selectExpr("explode(array(node, root)) AS node")
    internal_nodes_df = prepare_for_skew_join(
        endpoints_df.groupBy("node").count().filter("count > 1")
    )
    core_df = materialize(stars_df.join(internal_nodes_df, "node", "left_semi"))
    if core_df.isEmpty():
        return stars_df
    components_df = materialize(
        connected_components(_small_star(materialize(_large_star(core_df))))
    )
    leaves_df = (
        stars_df.join(internal_nodes_df, "node", "left_anti")
        .join(components_df.toDF("root", "least"), "root", "left")
        .selectExpr("node", "coalesce(least, root) AS root")
    )
    return components_df.unionByName(leaves_df)


def build_star_edges(endpoints: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array to edges from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return np.stack([nodes, nodes[roots]])[:, nodes[roots] != nodes]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars in bounded chunks, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            yield pa.record_batch(
                list(build_star_edges(endpoints)), names=["node", "root"]
            )

    ship_library(edges_df.sparkSession)
    return edges_df.mapInArrow(contract_partition, "node bigint, root bigint")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges_df.join(
        prepare_for_skew_join(min_neighbours_df), "root", "left"
    ).selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    return edges_df.join(prepare_for_skew_join(min_neighbours_df), "node").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
