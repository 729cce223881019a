"""The ledger as analysts see it: one current version per transaction.

Raw deliveries hold exact re-deliveries and corrected versions of the same
``transaction_id``. Every ledger report reads the *current* version, the one
with the latest ``created_at``; rows equal in ``(transaction_id, created_at)``
are copies of each other, so any one of them may be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.sources.tables import load

#: Ledger ids that payroll gives out start here, so no other job gives them out too.
PAYROLL_IDS, SINGLE_PAYMENT_IDS = 1 << 60, 2 << 60

CLEAN_COLUMNS = [
    "transaction_id", "from_account_number", "to_account_number", "amount", "currency",
    "transaction_date", "created_at", "transaction_type", "transaction_status", "description",
    "suspicious_activity_flag", "event_date", "is_late",
]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a window group limit
    on both sides of the shuffle: each map task already drops the rows that
    cannot win, which acts as a map-side combine for re-delivered rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_versions(raw: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the version with the latest ``created_at``."""
    return latest_per_key(raw, ["transaction_id"], [F.col("created_at").desc()])


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(load(spark, data_dir, "ledger_txns"))


def last_plain_id(ledger: DataFrame) -> int:
    """The largest transaction id that payroll has not given out; 0 for an empty ledger."""
    return ledger.where(F.col("transaction_id") < PAYROLL_IDS).agg(F.max("transaction_id")).first()[0] or 0


def invalid_reason() -> Column:
    """Why a current version may not enter the clean ledger, or NULL if it may."""
    return (
        F.when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("currency").isNull() | (F.trim(F.col("currency")) == ""), F.lit("missing_currency"))
        .when(
            F.col("from_account_number").isNull() & F.col("to_account_number").isNull(),
            F.lit("no_account"),
        )
    )


def with_event_columns(df: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``is_late`` (arrived more than 24 hours after the event)."""
    return df.withColumns(
        {
            "event_date": F.to_date("transaction_date"),
            "is_late": F.col("created_at") > F.col("transaction_date") + F.expr("INTERVAL 24 HOURS"),
        }
    )


def split_clean(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current versions into (clean rows, quarantined rows with a reason)."""
    tagged = with_event_columns(current).withColumn("reason", invalid_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger: valid current versions with ``event_date`` and ``is_late``."""
    return split_clean(current_ledger(spark, data_dir))[0]
