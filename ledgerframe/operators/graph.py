"""Iterative graph jobs: chains to their top and transitive closures.

Both loop on the driver over *rounds*, never over data: each round is one
distributed join, its result is checkpointed to the shared folder so that
plans stay short and a lost executor only repeats the current round, and the
loop stops when a round adds nothing. Both need about log2 of the longest
chain or path in rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage


class CycleError(ValueError):
    """Raised when a graph that must be acyclic holds a cycle."""


def chain_tops(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """For every node, the end of its parent chain (``top``) and the number of links (``depth``).

    A link is followed while the parent is non-NULL and names an existing
    node. Nodes on or leading into a cycle get NULL ``top`` and ``depth``.
    Returns ``(id_col, top, depth)``.
    """
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = nodes.select(F.col("id").alias("pid"))
    linked = nodes.join(known, F.col("parent") == F.col("pid"), "left")
    state = cut_lineage(
        linked.select(
            "id",
            F.coalesce(F.col("pid"), F.col("id")).alias("ptr"),
            F.when(F.col("pid").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
            F.col("pid").isNull().alias("done"),
        )
    )
    n = state.count()
    max_rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 2
    for _ in range(max_rounds):
        if state.where(~F.col("done")).isEmpty():
            break
        target = state.select(
            F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"), F.col("done").alias("t_done"),
        )
        active = state.where(~F.col("done")).join(target, F.col("ptr") == F.col("t_id"))
        moved = active.select(
            "id", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
        )
        state = cut_lineage(state.where(F.col("done")).unionByName(moved))
    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("done"), F.col("ptr")).alias("top"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )


def transitive_closure(
    edges: DataFrame, src: str = "member", dst: str = "role", reject_cycles: bool = False
) -> DataFrame:
    """All ``(src, dst)`` pairs joined by a path of edges, with the shortest path length.

    Path doubling: once all pairs up to length ``n`` are known, those at
    exactly ``n`` are joined with all known ones, which gives every pair up to
    ``2n``. The number of rounds grows with the logarithm of the longest
    shortest path. Each round's new pairs are checkpointed, so the closure is
    a union of stored pieces. Self pairs are never returned; with
    ``reject_cycles`` a path from a node back to itself raises
    :class:`CycleError`.
    """
    direct = cut_lineage(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
    )
    if reject_cycles and not direct.where(F.col("a") == F.col("b")).isEmpty():
        raise CycleError("a member belongs to itself")
    closure = direct.where(F.col("a") != F.col("b")).withColumn("depth", F.lit(1))
    frontier, length = closure, 1
    while True:
        onward = closure.select(F.col("a").alias("mid"), F.col("b").alias("end"), F.col("depth").alias("more"))
        grown = cut_lineage(
            frontier.where(F.col("depth") == length)
            .join(onward, F.col("b") == F.col("mid"))
            .groupBy("a", F.col("end").alias("b"))
            .agg((F.min("more") + length).alias("depth"))
            .join(closure.select("a", "b"), ["a", "b"], "left_anti")
        )
        if reject_cycles and not grown.where(F.col("a") == F.col("b")).isEmpty():
            raise CycleError("membership cycle through roles")
        frontier = grown.where(F.col("a") != F.col("b"))
        if frontier.isEmpty():
            break
        closure = closure.unionByName(frontier)
        length *= 2
    return closure.select(F.col("a").alias(src), F.col("b").alias(dst), F.col("depth").cast("int"))
