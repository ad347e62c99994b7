"""Compute connected components without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.frames import broadcast_or_salted_join, materialise


def _orient_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    return edges.filter("node != lower")


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour (``parent``) and its edge counts by direction (``down``, ``up``)."""
    by_id = edges.selectExpr(
        "stack(2, node, lower, lower, NULL) AS (id, below)"
    ).groupBy("id")
    up = F.count_if(F.isnull("below")).alias("up")
    return materialise(
        by_id.agg(F.min("below").alias("parent"), F.count("below").alias("down"), up),
        "neighbourhoods",
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every linked node except each component's smallest, which is the component id.

    ``pairs`` is a materialised edge list with two id columns. In each iteration a node's smallest neighbour becomes its
    parent; the parent edge is redirected to the grandparent, and every other edge to the parents of its endpoints. The
    graph never grows, and long paths shrink geometrically (based on Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms", 2019).
    """
    edges = _orient_edges(pairs, pairs[0], pairs[1])
    # The graph has converged to a star forest once no node has two lower neighbours, or both a lower and a higher one.
    while (
        (nodes := _neighbourhoods(edges))
        .filter("down > 1 OR down = 1 AND up > 0")
        .count()
    ):
        children = nodes.filter("down > 0")
        lower_parents = children.selectExpr(
            "id AS lower", "parent AS lower_parent", "up AS count"
        )
        node_parents = children.selectExpr("id AS node", "parent", "down AS count")
        joined = broadcast_or_salted_join(
            edges, lower_parents.filter("count > 0"), "lower", "node", "left"
        ).drop("count")
        joined = broadcast_or_salted_join(joined, node_parents, "node", "lower")
        new_src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = materialise(
            _orient_edges(
                joined, new_src, F.coalesce("lower_parent", "lower")
            ).distinct(),
            "edges",
        )
    return edges.toDF("node", "component")
