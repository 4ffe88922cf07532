"""Iterative graph algorithms on edge tables. Progress is checkpointed to a workspace to survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from largada.operators.groups import build_lookup_table
from largada.sources.workspace import Workspace

# Iterations in one query reuse a single shuffle of the edges; more per query would only slow down planning.
STEPS_PER_QUERY = 5


def propagate_values(
    edges: DataFrame, node_values: DataFrame, num_iterations: int, workspace: Workspace
) -> DataFrame:
    """Iteratively set each node's value to the sum of ``weight * value + offset`` over its incoming edges.

    ``edges`` has ``source``, ``target``, ``weight`` and ``offset``, and should be materialized.
    ``node_values`` and the result have ``node`` and ``value``. Map-side aggregation handles skew from nodes
    with high in-degree; the join stays eligible for skew splitting, which handles high out-degree.
    """
    message = (col("weight") * col("value") + col("offset")).alias("value")
    for iteration in range(1, num_iterations + 1):
        edges_with_values = edges.join(
            node_values.withColumnRenamed("node", "source"), "source"
        )
        messages = edges_with_values.select(col("target").alias("node"), message)
        node_values = build_lookup_table(
            messages, ["node"], F.sum("value").alias("value")
        )
        if iteration % STEPS_PER_QUERY == 0 and iteration < num_iterations:
            node_values = workspace.keep(node_values)
    return node_values


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each node's ``root``, the lowest id in its component, given edges between ``node`` and ``other``.

    Root nodes are omitted. Uses the alternating algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the edge count never grows, and each iteration halves the length of a chain.
    """
    pairs = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    pairs = workspace.keep(pairs.distinct())
    while not _is_star_forest(pairs):
        pairs = workspace.keep(
            _small_star(workspace.keep(_large_star(pairs))).distinct()
        )
    return pairs.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(pairs: DataFrame) -> DataFrame:
    return build_lookup_table(pairs, ["high"], F.min("low").alias("lowest"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(pairs).withColumnRenamed("high", "low")
    return pairs.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    return pairs.join(_get_min_neighbours(pairs), "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = pairs.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
