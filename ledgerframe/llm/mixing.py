"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times. The number follows a
Poisson distribution whose mean is the repetition rate that brings the
document's source to its target share of the mix. It is found by inverting
the distribution at a uniform value hashed from the document, so the same
input and seed always give the same mix, whatever the partitioning. The copies
are then shuffled globally by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents, written

#: A mean above this is split into equal parts whose counts are added, which
#: leaves the distribution unchanged and keeps the table of each part short.
PART_MEAN = 8.0
#: Probability beyond this many repetitions is below 1e-30 for a mean of PART_MEAN.
PART_TERMS = 60
#: Uniform values have this many bits, fewer than the rounding error of the summed distribution.
UNIFORM_BITS = 40


def repetition_rates(
    docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """Mean number of repetitions per source, as ``(source, rate)``.

    A source's size is its number of characters plus one per document.
    ``weights`` holds ``(source, weight)``; a source that it does not list, or
    lists without a positive weight, gets rate 0. Without it, a source's weight is its share of the
    corpus to the power of ``temperature``, which favours small sources. The
    mix has ``epochs`` times the size of the corpus. NULL is a source like any other.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("size")
    )
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("of")).agg(F.max("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
        )
    weighed = written(weighed, "source-sizes")
    total = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    if not total.all_weight:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    scale = epochs * total.all_size / total.all_weight
    return weighed.select("source", (F.lit(scale) * F.col("weight") / F.col("size")).alias("rate"))


def poisson_table(mean: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PART_TERMS)), start, add, lambda state: state["sums"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    temperature: float = 0.5,
    epochs: float = 1.0,
    seed: int = 17,
    copy_column: str | None = None,
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares, in random order.

    See :func:`repetition_rates` for the targets. Rows that are equal in
    ``doc_id`` and ``text`` get the same number of repetitions. Returns the
    columns of ``docs``; ``copy_column`` names one more column for the number of the
    repetition, from 1 (it replaces an input column of that name). NULL texts
    and ids are handled like any other value; an empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, temperature, epochs)
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    tables = written(
        rates.select(F.col("source").alias("of"), parts.alias("parts"), poisson_table(F.col("rate") / parts).alias("sums")),
        "poisson-tables",
    )

    def uniform(part: Column) -> Column:
        drawn = F.xxhash64("draw", part).bitwiseAND(F.lit((1 << UNIFORM_BITS) - 1))
        return drawn.cast("double") / F.lit(float(1 << UNIFORM_BITS))

    repeats = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("sums", lambda s: s <= uniform(part))),
    )
    copies = (
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        )
        .join(tables, F.col("row.source").eqNullSafe(F.col("of")))
        .select("row", "draw", repeats.alias("repeats"))
        .where("repeats > 0")
        .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))
        .withColumn("order", F.xxhash64("draw", "copy", F.lit(seed)))
        .repartition("order")
        .sortWithinPartitions("order")
    )
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != copy_column]
    return copies.select(*columns, *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of all documents with small sources raised (temperature 0.5), each copy numbered."""
    return mix_sources(documents(spark, folder), copy_column="copy_no")
