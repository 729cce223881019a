"""Joins on ``right.pos < left.pos`` as an equi-join, without comparing every pair.

Of two different numbers, the smaller one has a 0 where their highest
differing bit is and the larger one a 1; all bits above agree. Each right row
is keyed by every prefix of its position's bits, each left row by the prefixes
that end in a 1, with that 1 turned to 0. A pair meets on exactly one key, and
only if the right position is smaller. The work is 64 short rows per input row
plus the output, whatever the sizes, and Spark picks the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64


def _ordered_bits(pos: str) -> F.Column:
    """``pos`` with its sign bit turned over, so that bit order is number order."""
    return F.col(pos).cast("bigint").bitwiseXOR(F.lit(-(2**63)))


def join_earlier(left: DataFrame, right: DataFrame, left_pos: str, right_pos: str) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows with ``right[right_pos] < left[left_pos]``.

    Positions are whole numbers; rows without one have no partner.
    """
    levels = F.sequence(F.lit(0), F.lit(BITS - 1))

    def prefix(bits: F.Column, level: F.Column) -> F.Column:
        return F.call_function("shiftrightunsigned", bits, level)

    ends_in_one = F.filter(levels, lambda n: prefix(_ordered_bits(left_pos), n).bitwiseAND(F.lit(1)) == 1)
    keyed_left = left.where(F.col(left_pos).isNotNull()).withColumn(
        "_key", F.explode(F.transform(ends_in_one, lambda n: F.struct(
            n.alias("level"), (prefix(_ordered_bits(left_pos), n) - 1).alias("prefix"))))
    )
    keyed_right = right.where(F.col(right_pos).isNotNull()).withColumn(
        "_key", F.explode(F.transform(levels, lambda n: F.struct(
            n.alias("level"), prefix(_ordered_bits(right_pos), n).alias("prefix"))))
    )
    return keyed_left.join(keyed_right, "_key").drop("_key")
