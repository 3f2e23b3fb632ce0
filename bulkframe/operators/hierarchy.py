"""Traverse a self-referencing table to any depth, handling cycles and missing parents.

Both operators use pointer jumping: each pass quadruples the distance a pointer spans, so the number
of passes is logarithmic in the depth. The result of each pass is materialized as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save

LOADABLE = "loadable"

_JUMPS_PER_PASS = 3


def assign_load_waves(rows: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each row's id, parent, ``verdict`` and, if it is loadable, its ``wave``.

    Roots are wave 1 and every other row comes one wave after its parent. A row is not loadable if
    its ancestor chain reaches a ``missing_ancestor`` or a ``cycle``.
    """
    is_root = F.col(parent_column).isNull()
    is_pending = F.col("verdict").isNull()
    nodes = rows.select(
        F.col(id_column).alias("node"),
        F.col(parent_column).alias("parent"),
        F.col(parent_column).alias("up"),
        (~is_root).cast("bigint").alias("hops"),
        F.when(is_root, LOADABLE).alias("verdict"),
    )
    resolved = nodes.where(~is_pending)
    pending = nodes.where(is_pending)
    stride = 1
    while True:
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump_pointers(pending, nodes)
        stride *= _JUMPS_PER_PASS + 1
        updated = save(pending)
        nodes = resolved.unionByName(updated)
        # Any longer acyclic chain would have had a node resolve at this pass's hop limit.
        if _max_hops(updated.where(~is_pending)) != stride - 1:
            break
        resolved = resolved.unionByName(updated.where(~is_pending))
        pending = updated.where(is_pending)
    return nodes.select(
        F.col("node").alias(id_column),
        F.col("parent").alias(parent_column),
        F.coalesce("verdict", F.lit("cycle")).alias("verdict"),
        F.when(F.col("verdict") == LOADABLE, F.col("hops") + 1)
        .cast("int")
        .alias("wave"),
    )


def find_ancestors(
    start_ids: DataFrame, rows: DataFrame, id_column: str, parent_column: str
) -> DataFrame:
    """Return the row and its ancestors for each distinct id in the single-column ``start_ids``.

    The result has ``wanted_id``, the columns of ``rows`` and ``hops``, the shortest path length.
    """
    distinct_ids = start_ids.toDF("wanted_id").distinct()
    visited = save(
        distinct_ids.select(
            "*", F.col("wanted_id").alias("node"), F.lit(0).alias("hops")
        )
    )
    edges = rows.select(
        F.col(id_column).alias("node"), F.col(parent_column).alias("up")
    ).dropna()
    stride = 1
    while True:
        frontier = visited
        for _ in range(_JUMPS_PER_PASS):
            frontier = _follow_edges(frontier, edges).withColumn(
                "hops", F.col("hops") + stride
            )
            visited = visited.unionByName(frontier)
        visited = save(
            visited.groupBy("wanted_id", "node").agg(F.min("hops").alias("hops"))
        )
        stride *= _JUMPS_PER_PASS + 1
        if _max_hops(visited) != stride - 1:
            return skew_join(
                visited.withColumnRenamed("node", id_column), rows, id_column
            )
        edges = _extend_edges(edges)


def _max_hops(rows: DataFrame) -> int | None:
    return rows.agg(F.max("hops")).first()[0]


def _jump_pointers(pending: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each pending node's pointer with the pointer of its current target."""
    next_pointer = F.struct("up", "hops", "verdict").alias("next")
    targets = nodes.select(F.col("node").alias("up"), next_pointer)
    missing_ancestor = F.when(F.col("next").isNull(), "missing_ancestor")
    return skew_join(pending, targets, "up", "left").select(
        "node",
        "parent",
        "next.up",
        (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
        F.coalesce("verdict", "next.verdict", missing_ancestor).alias("verdict"),
    )


def _follow_edges(rows: DataFrame, edges: DataFrame) -> DataFrame:
    return skew_join(rows, edges, "node").drop("node").withColumnRenamed("up", "node")


def _extend_edges(edges: DataFrame) -> DataFrame:
    paths = edges.select(F.col("node").alias("origin"), F.col("up").alias("node"))
    for _ in range(_JUMPS_PER_PASS):
        paths = _follow_edges(paths, edges)
    return save(paths.select(F.col("origin").alias("node"), F.col("node").alias("up")))
