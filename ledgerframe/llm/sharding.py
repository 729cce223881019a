"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring
table is kept, and when a shard is appended only the keys that move into it
change place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents, utf8_bytes, written

#: A shard's rows are numbered in slices of about this many.
SLICE_ROWS = 50_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each unsigned 64-bit key, after Lamping and Veach."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        target[moving] = ((shard[moving] + 1) * scale).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a 64-bit key column."""

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(key)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every row of ``docs`` in a shard and number the rows of each shard.

    The key is the hash of ``doc_id``, so repeated rows share a shard and NULL
    ids all go to the same one. ``size`` is the text's UTF-8 bytes plus one, a
    NULL text having none, and ``text_crc32`` the CRC-32 of those bytes (0 for
    NULL). ``slot`` numbers a shard's rows from 0 without gaps: slices of a
    shard are numbered in parallel and moved up by the sizes of the slices before them.
    ``grown_shard`` is the shard after one more has been appended. An empty
    table gives an empty result; other columns are ignored.
    """
    key = F.xxhash64("doc_id")
    rows = docs.select(
        "doc_id",
        (utf8_bytes(F.col("text")) + 1).alias("size"),
        F.coalesce(F.crc32(F.encode(F.col("text"), "UTF-8")), F.lit(0)).cast("bigint").alias("text_crc32"),
    )
    placed = written(
        rows.withColumn("shard", shard_of(key, shards))
        .withColumn("grown_shard", shard_of(key, shards + 1))
        .withColumn("row", F.monotonically_increasing_id()),
        "shards",
    )
    slices = max(32, -(-placed.count() // (shards * SLICE_ROWS)))
    sliced = placed.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(
        sliced.groupBy("shard", "slice").count()
        .select("shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")),
        "shard-offsets",
    )
    at = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("row")) - 1
    return sliced.join(offsets, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("offset") + at).alias("slot"), "grown_shard",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards."""
    return shard_documents(documents(spark, folder), 8)
