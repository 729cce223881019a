"""Ledger ingestion: the clean current-version table, slice rebuilds, ids and retyping.

The clean ledger is written partitioned by ``event_date`` so that date
filters prune whole folders. Rebuilding one date writes only that partition, of
the clean table and of the quarantine: other dates are not
touched, and readers see either the old or the new slice, never a mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.ids import assign_ids as number_rows
from ledgerframe.plans.sql_common import CLEAN_CTE
from ledgerframe.plans import workforce
from ledgerframe.sources.ledger import CLEAN_COLUMNS, clean_ledger, current_versions, split_clean
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import load

CLEAN_TABLE = "ledger_clean"
QUARANTINE_TABLE = "ledger_quarantine"


def ingest(spark: SparkSession, raw: DataFrame, store: TableStore) -> DataFrame:
    """Write the clean table (by event_date) and the quarantine; publish both together."""
    current = current_versions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, quarantine = split_clean(current)
        store.commit({
            CLEAN_TABLE: store.stage(CLEAN_TABLE, clean, ["event_date"], ["transaction_id"]),
            QUARANTINE_TABLE: store.stage(QUARANTINE_TABLE, quarantine, ["event_date"], ["transaction_id"]),
        })
    finally:
        current.unpersist()
    return store.read(CLEAN_TABLE).select(*CLEAN_COLUMNS)


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw deliveries, keep current versions, quarantine invalid ones, write the clean ledger."""
    return ingest(spark, load(spark, data_dir, "ledger_txns"), TableStore.of(spark, data_dir))


LEDGER_INGEST_SQL = "WITH" + CLEAN_CTE + "\nSELECT * FROM clean"


def rebuild_slice(spark: SparkSession, raw: DataFrame, day: dt.date, store: TableStore) -> DataFrame:
    """Recompute the clean rows of ``day`` and swap them in as that date's partition.

    Only transactions with some delivery on ``day`` can have their current
    version there, so the dedupe runs on those ids alone.
    """
    ids = raw.where(F.to_date("transaction_date") == F.lit(day)).select("transaction_id").distinct()
    candidates = raw.join(ids, "transaction_id", "left_semi")
    rebuilt = [rows.where(F.col("event_date") == F.lit(day)) for rows in split_clean(current_versions(candidates))]
    if not store.published(CLEAN_TABLE):
        ingest(spark, raw, store)
    store.commit({
        table: store.stage_parts(table, rows, "event_date", [day], ["transaction_id"])
        for table, rows in zip((CLEAN_TABLE, QUARANTINE_TABLE), rebuilt, strict=True)
    })
    return store.read(CLEAN_TABLE).where(F.col("event_date") == F.lit(day)).select(*CLEAN_COLUMNS)


def replace_where(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    """Rebuild the clean ledger's ``day`` partition from the raw deliveries."""
    return rebuild_slice(spark, load(spark, data_dir, "ledger_txns"), day, TableStore.of(spark, data_dir))


REPLACE_WHERE_SQL = "WITH" + CLEAN_CTE + "\nSELECT * FROM clean WHERE event_date = DATE '2024-06-28'"


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sequence numbers for the clean ledger in (transaction_date, transaction_id) order."""
    clean = clean_ledger(spark, data_dir).select("transaction_id", "transaction_date")
    return number_rows(clean, ["transaction_date", "transaction_id"]).select("transaction_id", "seq_id")


ASSIGN_IDS_SQL = "WITH" + CLEAN_CTE + """
SELECT transaction_id, row_number() OVER (ORDER BY transaction_date, transaction_id) AS seq_id FROM clean
"""


def change_column_type(spark: SparkSession, data_dir: str, type_: str = "decimal(9,2)") -> DataFrame:
    """Narrow the clean ledger's amount to cents; rewrite only if every value fits."""
    clean = clean_ledger(spark, data_dir)
    rounded = F.round(F.col("amount"), 2)
    fits = rounded.try_cast(type_).isNotNull() | F.col("amount").isNull()
    report = clean.select(
        "transaction_id",
        F.col("amount").alias("old_amount"),
        F.when(fits, rounded).cast(type_).alias("new_amount"),
        fits.alias("fits"),
    )
    if report.where(~F.col("fits")).isEmpty():
        TableStore.of(spark, data_dir).write(
            CLEAN_TABLE, clean.withColumn("amount", rounded.cast(type_)), partition_by=["event_date"],
            sort_by=["transaction_id"],
        )
    return report


CHANGE_COLUMN_TYPE_SQL = "WITH" + CLEAN_CTE + """
SELECT transaction_id, amount AS old_amount,
       CASE WHEN abs(round(amount, 2)) < 10000000 THEN CAST(round(amount, 2) AS DECIMAL(9,2)) END AS new_amount,
       abs(round(amount, 2)) < 10000000 AS fits
FROM clean
"""


class NotMaterializedError(RuntimeError):
    """The stored summary has not been refreshed yet."""


def refresh_dept_summary(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Recompute the department summary and replace the stored table if its key is unique."""
    fresh = workforce.dept_summary(spark, data_dir)
    dupes = fresh.groupBy("dept_id").count().where(F.col("count") > 1)
    if not dupes.isEmpty():
        raise ValueError("dept_id is not unique in the department summary; the stored table is kept")
    return store.write("dept_summary", fresh)


def read_dept_summary(store: TableStore) -> DataFrame:
    """The stored summary as of its last refresh; fails before the first one."""
    if not store.published("dept_summary"):
        raise NotMaterializedError("dept_summary has not been refreshed yet")
    return store.read("dept_summary")


def dept_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the department summary by full recomputation and return the stored rows."""
    return refresh_dept_summary(spark, data_dir, TableStore.of(spark, data_dir))
