"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in component size, even for long chains, and the edge count never grows.
High-degree nodes are handled by partial aggregation and a join that can split skewed keys, never by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.operators.relational import aggregate, join_null_safe
from spendloom.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component."""
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = scratch.materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = scratch.materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return join_null_safe(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_null_safe(edges, _smallest_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "inline(array((high AS node, true AS is_high), (low AS node, false AS is_high)))"
    )
    nodes = aggregate(
        endpoints, ["node"], "bool_or(is_high) AND count(*) > 1 AS unsettled"
    )
    return nodes.filter("unsettled").isEmpty()
