"""Dense, repeatable sequence numbers without a single-partition window.

``row_number() OVER (ORDER BY k)`` moves every row into one task. Instead the
rows are range-partitioned on the order key and sorted within partitions;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower 33), the per-partition row counts become offsets through
a running sum over one row per partition, and the offsets are broadcast —
their size is the partition count, not the data size. The numbered rows are
checkpointed first so that counting and numbering read the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage

_ROW_BITS = 33


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    out: str = "seq_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, without gaps.

    ``order_by`` must be a unique key for the numbering to be the same on
    every run; ties otherwise get an arbitrary but gap-free order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    local = cut_lineage(keyed.withColumn("_mid", F.monotonically_increasing_id()))
    local = local.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _ROW_BITS),
            "_row": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.col("_off") + F.col("_row") + F.lit(start)).drop(
        "_mid", "_part", "_row", "_off"
    )
