"""Batches of documents of similar length with little padding.

A histogram of all lengths is gathered, dynamic programming chooses the length
limits of the buckets that need the least padding, and each bucket is cut into
batches that stay within a token budget once padded to the bucket's limit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents, utf8_bytes, written

#: Lengths are rounded up to this many leading bits, so the histogram has at most 2**6 bins per power of two.
LENGTH_BITS = 7


def rounded_length(length: Column) -> Column:
    """``length`` rounded up to ``LENGTH_BITS`` significant bits (exact below 2**LENGTH_BITS)."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - (LENGTH_BITS - 1), F.lit(0)))
    return (F.ceil(length / step) * step).cast("bigint")


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` upper limits that minimise total padding.

    ``lengths`` are distinct and ascending. Everything up to a limit and above
    the previous one is padded to that limit.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        new[0] = 0.0
        for end in range(1, n + 1):
            padded = cost[:end] + (before[end] - before[:end]) * float(lengths[end - 1])
            choice[end] = int(np.argmin(padded))
            new[end] = padded[choice[end]]
        cost = new
        choices.append(choice)
    limits, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        limits.append(int(lengths[end - 1]))
        end = int(choice[end])
    return limits[::-1]


def pack_batches(
    docs: DataFrame, length: Column | None = None, buckets: int = 32, token_budget: int = 131_072
) -> DataFrame:
    """Assign every row of ``docs`` to a batch of its length bucket.

    ``length`` is a document's number of tokens; by default tokens are UTF-8
    bytes plus one that ends the text, so NULL and empty texts have length 1.
    A bucket's limit is the longest length in it, rounded up to 7 significant
    bits. A batch holds as many documents as fit the budget when padded to the
    limit, and at least one, so a document over the budget is a batch of its own.

    A bucket is numbered in slices of some 32 batches, each slice in one task,
    and only the last batch of a slice may be short; no task sees a whole bucket.

    Returns ``doc_id, n_tokens, bucket_limit, batch_id, place``: ``batch_id`` is
    unique over all buckets and ``place`` counts from 0. Repeated rows are packed
    each on its own. An empty table gives an empty result.
    """
    tokens = (utf8_bytes(F.col("text")) + 1) if length is None else F.coalesce(length, F.lit(0))
    sized = written(
        docs.select("doc_id", tokens.cast("bigint").alias("n_tokens"))
        .withColumn("rounded", rounded_length(F.col("n_tokens")))
        .withColumn("row", F.monotonically_increasing_id()),
        "lengths",
    )
    histogram = sized.groupBy("rounded").count().orderBy("rounded").toPandas()
    limits = best_limits(histogram["rounded"].to_numpy(), histogram["count"].to_numpy(), buckets)
    plan, low = [], -1
    for limit in limits:
        inside = histogram[(histogram["rounded"] > low) & (histogram["rounded"] <= limit)]
        capacity = max(1, token_budget // max(1, limit))
        plan.append((low, limit, capacity, max(1, -(-int(inside["count"].sum()) // max(1024, 32 * capacity)))))
        low = limit
    if not plan:
        plan = [(-1, 0, 1, 1)]
    limit_list = F.array(*[F.lit(p[1]).cast("bigint") for p in plan])
    number = F.size(F.filter(limit_list, lambda limit: limit < F.col("rounded"))) + 1
    of_bucket = lambda k: F.element_at(F.array(*[F.lit(p[k]).cast("bigint") for p in plan]), F.col("bucket"))
    slices = (
        sized.withColumn("bucket", number)
        .withColumn("slice", F.pmod(F.xxhash64("row"), of_bucket(3)))
        .withColumn("at", F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("n_tokens", "row")) - 1)
    )
    return slices.select(
        "doc_id", "n_tokens", of_bucket(1).alias("bucket_limit"),
        (
            F.shiftleft(F.col("bucket").cast("bigint"), 48) + F.shiftleft(F.col("slice"), 20)
            + F.floor(F.col("at") / of_bucket(2))
        ).alias("batch_id"),
        F.pmod(F.col("at"), of_bucket(2)).cast("int").alias("place"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into batches of 131,072 byte tokens over 32 length buckets."""
    return pack_batches(documents(spark, folder))
