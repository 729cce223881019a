"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import written


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` ``(u, v)`` with ``m``, the least of ``u`` and all its neighbours ``v``."""
    least = written(edges.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs under one other node at most, and that one under none."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    )).alias("r")).select("r.*")
    return roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component, as ``(node, component)``.

    ``edges`` has the columns ``a`` and ``b``; loops and repeated edges do no harm.
    Alternates the large-star and small-star steps of Kiveris et al.: each hangs
    nodes under smaller ones until every component is a star around its
    smallest node. The number of edges never grows, a node with very many neighbours is only ever joined
    with one row, and the number of steps grows with the logarithm of the size.
    """
    current = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    while not _all_stars(current):
        both = _with_least(current.union(current.select("v", "u")))
        large = written(both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        small = _with_least(large)
        current = written(
            small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), "m"), F.struct("u", "m"))).alias("e"))
            .select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(),
            "edges",
        )
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
