"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new pseudo-random order and merges every node into its first-ranked
neighbour, which may be itself. This removes a constant fraction of the nodes in any graph, so long
chains converge in a logarithmic number of iterations and converged components add no further cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save

_EDGES_PER_TASK = 2**18


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges ``(a, b)``.

    Endpoints must not be null. Each component is identified by one of its nodes. No task ever
    materializes a node's adjacency list.
    """
    edges = save(edges.select("a", "b"))
    leader_dfs = []
    while edge_count := edges.count():
        num_partitions = edge_count // _EDGES_PER_TASK + 1
        leader_dfs.append(
            save(_elect_leaders(edges, seed=len(leader_dfs)).coalesce(num_partitions))
        )
        edges = save(_contract_edges(edges, leader_dfs[-1]).coalesce(num_partitions))

    components = leader_dfs.pop() if leader_dfs else edges.toDF("node", "leader")
    for leaders in reversed(leader_dfs):
        joined = skew_join(leaders, components.toDF("leader", "last"), "leader", "left")
        components = joined.select("node", F.coalesce("last", "leader").alias("leader"))
    return components.toDF("node", "component")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("leader"))
        for col in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = skew_join(edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    leader_cols = ("leader_a", "leader_b")
    normalized = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return normalized.where(F.col("a") != F.col("b")).distinct()
