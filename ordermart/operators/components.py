"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbor with the smallest hash, shrinking the graph by a constant
factor. The number of iterations is therefore logarithmic in the graph size, even for a long chain, where
label propagation would need one iteration per edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Nodes with only self-loops are excluded. Both sides of every join come directly from a shuffle,
    so Spark can split the skewed partition of a high-degree node.
    """
    leader_mappings = []
    edges = checkpoint(_normalize_edges(edges))
    while not edges.isEmpty():
        leader_mappings.append(
            checkpoint(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = checkpoint(
            _normalize_edges(_contract_edges(edges, leader_mappings[-1]))
        )

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return checkpoint(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among itself and its neighbors."""

    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    return joined.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"))
