"""Computes connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.operators.joins import skew_join_aggregate
from tailback.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``root``, the smallest node in its component. Roots are omitted."""
    edges = checkpoint(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return skew_join_aggregate(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join_aggregate(
        edges, edges.groupBy("node").agg(F.min("root").alias("smallest")), "node"
    )
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, to a root with no outgoing edges."""
    endpoints_by_id = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    ).groupBy("id")
    return (
        endpoints_by_id.agg(F.expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
