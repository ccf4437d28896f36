"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the lowest hash, which shrinks the graph by a
constant factor regardless of its diameter. Representatives are chosen with an aggregation and applied
with a plain join, so neither a high-degree node nor a giant component ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from blotter.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by one of its nodes.

    Node ids can be numbers or strings, and edges are undirected. Pass an isolated node as a self-loop.
    """
    edges = materialize(edges.toDF("a", "b"), "links")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings)), "leaders"
        )
        edges = materialize(_contract_edges(edges, representatives), "links")
        mappings.append(representatives)

    labels = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        labels = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS low",
        )
        .groupBy("node")
        .agg(expr(f"min_by(low, xxhash64({seed}, low)) AS leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
