"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge in a
roughly logarithmic number of iterations, and adjacency lists are never collected.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.workspace import materialize_as_parquet, checkpoint


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected ``node``-``root`` edges.

    The minimum node of each component has no row of its own.
    """
    oriented_edges = input_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = checkpoint(oriented_edges.where(col("node") != col("root")).distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize_as_parquet(
            _small_star(checkpoint(_large_star(edges))), "links"
        )
    return edges


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's minimum reachable node within one task, to reduce the edge count before a shuffle."""
    root = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    with_min_root = edges.join(_min_root_per_node(edges, "root"), "root", "left")
    return with_min_root.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum root, and connect its other roots to that root."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = edges.join(_min_root_per_node(edges, "node"), "node")
    return with_min_root.select(
        node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "member"))
    degrees = endpoints.groupBy("member").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.where((col("end") == 0) & (col("edges") > 1)).isEmpty()
