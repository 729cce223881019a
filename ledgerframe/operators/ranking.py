"""Ranks and best-per-group rows that do not funnel a large group into one task.

``rank() OVER (PARTITION BY g ORDER BY v)`` sorts every row of a group in a
single task. A rank only depends on how many rows of the group sort before
a value, so it is computed on the table of distinct ``(group, value)``
counts, range-partitioned across tasks, with per-partition offsets, and
joined back. Best-per-group rows use a ``min`` over a sort key, which Spark
aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage


def rank_by_value(
    df: DataFrame,
    group: str,
    value: str,
    out: str = "rank",
    descending: bool = True,
    nulls_first: bool = True,
) -> DataFrame:
    """Add ``out``: the SQL ``rank()`` of ``value`` within ``group`` (ties share, gaps follow).

    NULL groups form one group; NULL values all share one rank, placed first
    or last as asked. The rank is ``1 +`` the number of the group's rows that
    sort before the value. It is computed on the distinct ``(group, value)``
    counts, range-partitioned on ``(group, sort key)`` so that even a group
    holding most of the rows is spread over many tasks: each task adds its
    local running count to the totals of the group's earlier partitions
    (a small table with one row per partition and group).
    """
    v = F.col(value)
    counts = df.groupBy(F.col(group).alias("_g"), v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keyed = counts.withColumns(
        {
            "_k1": F.col("_v").isNotNull() if nulls_first else F.col("_v").isNull(),
            "_k2": -F.col("_v") if descending else F.col("_v"),
        }
    )
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = cut_lineage(
        keyed.repartitionByRange(n, "_g", "_k1", "_k2").withColumn("_pid", F.spark_partition_id())
    )
    totals = spread.groupBy("_g", "_pid").agg(F.sum("_n").alias("_t"))
    earlier = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_g").alias("_og"), F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
    )
    local = Window.partitionBy("_g", "_pid").orderBy("_k1", "_k2").rowsBetween(Window.unboundedPreceding, -1)
    within = spread.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    ranks = within.join(
        offsets, F.col("_g").eqNullSafe(F.col("_og")) & (F.col("_pid") == F.col("_opid"))
    ).select(
        F.col("_g").alias("_rg"), F.col("_v").alias("_rv"),
        (F.col("_off") + F.col("_before") + 1).cast("int").alias(out),
    )
    cond = F.col(group).eqNullSafe(F.col("_rg")) & F.col(value).eqNullSafe(F.col("_rv"))
    return df.join(ranks, cond, "left").drop("_rg", "_rv")


def first_by(sort_key: list[Column], payload: Column) -> Column:
    """Aggregate: ``payload`` of the row that sorts first by ``sort_key`` (ascending)."""
    return F.min(F.struct(*sort_key, payload.alias("_payload")))["_payload"]
