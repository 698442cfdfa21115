"""Record linkage: group keys that share an identifier, directly or transitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.operators.skew import salted_join
from stageloom.session import ScratchSpace


def link_keys(
    df: DataFrame, key: str, identifiers: Sequence[Column], scratch: ScratchSpace
) -> DataFrame:
    """Return one row per key with ``group_id`` (the smallest key in its group) and ``group_size``.

    Keys that share a value are linked to the smallest of them rather than pairwise. This yields
    the same connected components with one edge per key and shared value.
    """
    values = F.array(*(identifier.cast("string") for identifier in identifiers))
    key_identifiers = scratch.materialize(
        df.select(key, F.posexplode(values).alias("identifier", "value")).distinct()
    )
    non_null_identifiers = key_identifiers.dropna(subset="value")
    shared_identifiers = (
        non_null_identifiers.groupBy("identifier", "value")
        .agg(F.min(key).alias("low"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    edges = salted_join(
        non_null_identifiers, shared_identifiers, ["identifier", "value"], "inner"
    )
    components = connected_components(
        edges.select(F.col(key).alias("high"), "low"), scratch
    )

    members = components.select(
        F.col("high").alias(key), F.col("low").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn(key, F.col("group_id"))
    linked = salted_join(members, group_sizes, ["group_id"]).unionByName(roots)
    return (
        key_identifiers.select(key)
        .distinct()
        .join(linked, key, "left")
        .select(
            key,
            F.coalesce("group_id", key).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reduce ``high``-to-``low`` edges to one edge per non-root node, to its component's minimum.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the path length.
    """
    edges = scratch.materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.materialize(
            _small_star(scratch.materialize(_large_star(edges)))
        )
    return edges


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either one edge to a lower node or only edges from higher nodes."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.lit(True).alias("is_high")),
        F.struct(F.col("low").alias("node"), F.lit(False).alias("is_high")),
    )
    nodes = edges.select(F.inline(endpoints)).groupBy("node")
    degrees = nodes.agg(F.bool_or("is_high").alias("is_high"), F.count("*").alias("n"))
    return degrees.filter(F.col("is_high") & (F.col("n") > 1)).isEmpty()
