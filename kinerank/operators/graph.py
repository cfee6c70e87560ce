"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the smallest node in its ``component``.

    ``edges`` must have two columns of the same type. Implements the alternating star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): long chains converge in a
    logarithmic number of iterations, and the edge count never grows.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    oriented_edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.selectExpr("low AS high", "low").distinct()
    return oriented_edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = skew_safe_join(edges, min_neighbors, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = skew_safe_join(edges, min_neighbors, ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("max(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
