"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.joins import prepare_for_skew_join
from shopmart.runtime.scratch import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    ends = edges.select(
        F.posexplode(F.array("component", "doc_id")).alias("is_larger", "node")
    )
    nodes = ends.groupBy("node").agg(
        F.max("is_larger").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.where("is_child = 1 AND n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to the smallest id in its connected component.

    Input edges point from a `doc_id` to a smaller `component`. The smallest id has no output row of
    its own. Each iteration reconnects a node's other edges to its smallest neighbour and applies
    pointer jumping, converging in at most O(log^2 n) iterations (Liu and Tarjan, 2019).
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy("doc_id").agg(F.min("component").alias("parent"))
        parents = prepare_for_skew_join(min_neighbours, "doc_id")
        relinked = edges.join(parents, "doc_id").selectExpr(
            "if(component = parent, doc_id, component) AS doc_id", "parent"
        )
        compressed = relinked.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).select("doc_id", F.coalesce("grandparent", "parent").alias("component"))
        edges = materialize(compressed.distinct())
    return edges
