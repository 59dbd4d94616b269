"""Connected components of an edge list, without collecting any node or component in one task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfcast.session import materialize_to_parquet


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each non-root ``node`` to ``root``, its component's smallest node.

    In each iteration, every node picks its smallest neighbour as its parent, shortcuts to its
    grandparent, and moves its other edges to its parent (Liu and Tarjan, 2019). This halves path
    lengths. Each iteration is materialized, and the loop runs until convergence.
    """
    edges_df = _canonicalize_edges(input_edges_df, col("a"), col("b"))
    while True:
        parents_df = materialize_to_parquet(
            edges_df.groupBy("node").agg(F.min("target").alias("root")), "parents"
        )
        target_parents_df = parents_df.toDF("target", "above")
        # Both join inputs are materialized, so Spark can split the skewed keys of high-degree nodes.
        joined_df = edges_df.join(parents_df, "node").join(
            target_parents_df, "target", "left"
        )
        is_parent_edge = col("target") == col("root")
        if joined_df.filter(~is_parent_edge | col("above").isNotNull()).isEmpty():
            return parents_df
        new_src = when(is_parent_edge, col("node")).otherwise(col("root"))
        edges_df = _canonicalize_edges(joined_df, new_src, coalesce("above", "target"))


def relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``roots_df`` with its ``root``."""
    joined_df = df.join(roots_df, col(column) == col("node"), "left")
    return joined_df.withColumn(column, coalesce("root", column)).drop("node", "root")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("target")
    return materialize_to_parquet(
        df.filter(src != dst).select(*endpoints).distinct(), "links"
    )
