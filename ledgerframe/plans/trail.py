"""Following money onward from flagged transactions, from account to account."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage
from ledgerframe.sources.ledger import current_ledger
from ledgerframe.sources.store import TableStore

COLUMNS = ["transaction_id", "from_account_number", "to_account_number", "amount", "transaction_date"]


def kept_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` persisted in the partitions and order that joins on ``keys`` need, so that these do not shuffle it again."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(n, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # Spark knows the partitions of stored rows only once they are there.
    return kept


def money_trail(ledger: DataFrame, flagged: DataFrame, window_hours: int = 72) -> DataFrame:
    """The ``flagged`` transactions and all that pass their money on, with the least number of ``hops``.

    A transaction passes money on if one on the trail paid its sender earlier, by at most ``window_hours``. Both tables have the
    columns ``COLUMNS`` and no row in common.

    Time is cut into stretches of that length. A payment then reaches the later transactions of its own stretch, and of the next
    stretch those within the window. So of all payments into an account only the first and the last of a stretch
    matter, and a busy account costs one row for each stretch. Every step looks only at what has come earlier or later than in the steps before.
    """
    at = F.col("transaction_date")
    hours = F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(at)
    stretch = F.floor(hours / window_hours).cast("bigint")
    keep = [*COLUMNS, "_stretch"]
    sent = ledger.where("from_account_number IS NOT NULL").withColumn("_stretch", stretch).select(*keep)
    rows = kept_by(sent, ["from_account_number", "_stretch"])
    found = cut_lineage(flagged.withColumn("_stretch", stretch).select(*keep))
    trail, hops = [found.withColumn("hops", F.lit(0))], 0
    reached = None
    limit = F.col("transaction_date") - F.expr(f"INTERVAL {window_hours} HOURS")
    while not found.isEmpty():
        here = F.struct(F.col("_stretch"), at.alias("first"), F.lit(None).cast("timestamp_ntz").alias("last"))
        next_ = F.struct((F.col("_stretch") + 1).alias("_stretch"), F.lit(None).cast("timestamp_ntz").alias("first"), at.alias("last"))
        paid = (
            found.where("to_account_number IS NOT NULL").select(F.col("to_account_number").alias("_account"), F.explode(F.array(here, next_)).alias("s"))
            .groupBy("_account", F.col("s._stretch").alias("_at")).agg(F.min("s.first").alias("first"), F.max("s.last").alias("last"))
        )
        none = F.lit(None).cast("timestamp_ntz")
        if reached is None:
            news = paid.select("*", none.alias("old_first"), none.alias("old_last"))
        else:
            news = paid.join(reached, ["_account", "_at"], "left")
        news = cut_lineage(news.where(
            (F.col("first") < F.coalesce("old_first", F.lit("9999-12-31").cast("timestamp_ntz")))
            | (F.col("last") > F.coalesce("old_last", F.lit("0001-01-01").cast("timestamp_ntz")))
        ))
        within = lambda first, last: F.coalesce(at > F.col(first), F.lit(False)) | F.coalesce(limit <= F.col(last), F.lit(False))
        found = cut_lineage(
            rows.join(news, (F.col("from_account_number") == F.col("_account")) & (F.col("_stretch") == F.col("_at")))
            .where(within("first", "last") & ~within("old_first", "old_last")).select(*keep)
        )
        hops += 1
        trail.append(found.withColumn("hops", F.lit(hops)))
        now = news.select("_account", "_at", F.least("first", "old_first").alias("old_first"), F.greatest("last", "old_last").alias("old_last"))
        reached = now if reached is None else cut_lineage(reached.join(now, ["_account", "_at"], "left_anti").unionByName(now))
    rows.unpersist()
    return reduce(DataFrame.unionByName, trail).select(*COLUMNS, "hops")


def flagged_money_trail(spark: SparkSession, data_dir: str | TableStore, window_hours: int = 72) -> DataFrame:
    """Follow completed transactions onward from those that analysts flagged as suspicious."""
    ledger = current_ledger(spark, data_dir).where("transaction_status = 'completed'")
    is_flagged = F.coalesce("suspicious_activity_flag", F.lit(False))
    return money_trail(ledger.where(~is_flagged).select(*COLUMNS), ledger.where(is_flagged).select(*COLUMNS), window_hours)
