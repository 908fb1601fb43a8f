"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from shelfweld.operators.skew import lookup_join
from shelfweld.sources.scratch import materialize


def build_star_edges(
    memberships: DataFrame, group_column: str, node_column: str
) -> DataFrame:
    """Build edges ``a, b`` that connect each group's nodes as a star rather than a clique."""
    centers = memberships.groupBy(group_column).agg(F.min(node_column).alias("b"))
    return lookup_join(
        memberships.select(group_column, col(node_column).alias("a")),
        centers,
        [group_column],
    ).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge to another node. A component's id is its minimum node.

    Large-star and small-star steps alternate until each component is a single star (Kiveris et al., SoCC
    2014). The number of iterations is logarithmic in the longest path, and a node's neighbours are
    only aggregated to their minimum, never collected into a list.
    """
    oriented_edges = edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    graph = materialize(oriented_edges.distinct())
    while not _is_forest_of_stars(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    return graph.union(graph.select("low", "low").distinct()).toDF("node", "component")


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = lookup_join(
        graph, _min_neighbours(graph).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return with_min_neighbour.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    min_neighbours = _min_neighbours(graph)
    reconnected_edges = (
        lookup_join(graph, min_neighbours, ["high"])
        .filter("low != lowest")
        .select("low", "lowest")
    )
    return min_neighbours.union(reconnected_edges).toDF("high", "low").distinct()


def _is_forest_of_stars(graph: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_high").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()
