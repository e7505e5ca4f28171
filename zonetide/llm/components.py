"""Connected components of an undirected graph given as an edge list."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from zonetide.llm.skew import skew_aware_lookup
from zonetide.runtime.scratch import stage


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of indices in place. `roots` maps an index to the smallest one in its set.

    Tasks use this to emit one edge per node, regardless of how many edges they found locally.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _canonical_edges(df: DataFrame, left: Column, right: Column) -> DataFrame:
    edges = df.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    return stage(edges.filter("high != low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) edge list to `root`, its smallest reachable node.

    In each iteration, a node's smallest neighbour becomes its parent. The node is reattached to its
    grandparent and its other edges move to the parent, roughly halving path lengths. The algorithm
    converges when every component is a star. Each iteration is staged, and high-degree nodes are
    spread across tasks to avoid skew.
    """
    edges = _canonical_edges(links, col("left"), col("right"))
    while True:
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (key, below)")
        parents = stage(
            endpoints.groupBy("key").agg(
                coalesce(F.min("below"), "key").alias("value"),
                count("*").alias("weight"),
            )
        )
        if not parents.filter("value < key AND weight > 1").count():
            return parents.selectExpr("key AS node", "value AS root")
        edges = skew_aware_lookup(edges, col("high"), parents, "parent")
        edges = skew_aware_lookup(edges, col("low"), parents, "target")
        edges = _canonical_edges(
            edges, expr("if(low = parent, high, parent)"), col("target")
        )


def with_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `leader`, the minimum `first` per component, to a staged DataFrame of unique nodes."""
    members = stage(
        nodes.select("node", "first").join(connected_components(links), "node")
    )
    leaders = members.groupBy(col("root").alias("key")).agg(
        F.min("first").alias("value"), count("*").alias("weight")
    )
    node_leaders = skew_aware_lookup(
        members, col("root"), stage(leaders), "leader"
    ).select("node", "leader")
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
