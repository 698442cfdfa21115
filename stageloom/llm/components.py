"""Connected components, computed locally within a task or distributed over an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.llm.frames import stored
from stageloom.session import ScratchSpace


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place, mapping each node to its component's minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``parent``) edges to ``root``, its component's smallest node.

    Edges point from larger to smaller nodes. In each iteration, a node keeps the edge to its
    smallest parent, advances it to that node's smallest parent (pointer jumping), and moves its
    other edges to its smallest parent. Path lengths halve, so the iteration count is logarithmic in
    path length. Each iteration is materialized. Both sides of its joins are plain tables, so
    adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    with ScratchSpace() as scratch:
        directed_df = edges_df.select(
            F.greatest(node, parent).alias("node"),
            F.least(node, parent).alias("parent"),
        )
        edges_df = scratch.materialize(directed_df.filter(node != parent).distinct())
        while True:
            min_parent_df = scratch.materialize(
                edges_df.groupBy("node").agg(F.min(parent).alias("least"))
            )
            dst = F.coalesce("above", parent)
            src = F.when(parent == min_parent, node).otherwise(min_parent)
            updated_df = scratch.materialize(
                edges_df.join(min_parent_df, "node")
                .join(min_parent_df.toDF("parent", "above"), "parent", "left")
                .groupBy(
                    F.greatest(src, dst).alias("node"),
                    F.least(src, dst).alias("parent"),
                )
                .agg(
                    F.bool_or((parent != min_parent) | (parent != dst)).alias(
                        "has_moved"
                    )
                )
            )
            edges_df = updated_df.filter(node != parent).drop("has_moved")
            if not updated_df.agg(F.bool_or("has_moved")).first()[0]:
                roots_df = edges_df.select(parent.alias("node"), parent).distinct()
                return stored(
                    edges_df.unionByName(roots_df).toDF("node", "root"), "components"
                )
