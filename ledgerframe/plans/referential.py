"""Deletes under declared foreign keys, over any number of tables and levels.

The keys of deleted rows spread from parents to children along cascading foreign
keys until no new ones turn up. Only then each remaining row is held against the
restricting keys. Every step is a join of a table with the distinct
keys deleted so far, so a parent with very many children costs no more than one with few.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import load


@dataclass(frozen=True)
class ForeignKey:
    """Column ``column`` of ``child`` refers to the first column of ``parent``; NULL refers to nothing."""

    child: str
    column: str
    parent: str
    on_delete: str = "restrict"

    def __post_init__(self) -> None:
        if self.on_delete not in ("cascade", "restrict"):
            raise ValueError("on_delete must be 'cascade' or 'restrict'")


ORDER_KEYS = (
    ForeignKey("orders", "o_custkey", "customer", "cascade"),
    ForeignKey("lineitem", "l_orderkey", "orders", "cascade"),
    ForeignKey("lineitem", "l_partkey", "part", "restrict"),
)
#: Customers in debt and parts of the smallest size.
DEFAULT_DELETES = {"customer": "c_acctbal < 0", "part": "p_size = 1"}


def deleted_keys(tables: Mapping[str, DataFrame], keys: tuple[ForeignKey, ...], where: Mapping[str, str]) -> dict[str, DataFrame]:
    """For every table that others refer to, the distinct keys (``key``) of the rows to delete."""
    first = {name: F.col(df.columns[0]).alias("key") for name, df in tables.items()}
    parents = {k.parent for k in keys}
    distinct = lambda rows: cut_lineage(rows.where("key IS NOT NULL").distinct())
    known = {name: distinct(tables[name].where(where.get(name, "false")).select(first[name])) for name in parents}
    fresh = {name: rows for name, rows in known.items() if not rows.isEmpty()}
    cascading = [k for k in keys if k.on_delete == "cascade" and k.child in parents]
    while fresh:
        found: dict[str, list[DataFrame]] = {}
        for k in cascading:
            if k.parent in fresh:
                gone = fresh[k.parent].withColumnRenamed("key", "_gone")
                found.setdefault(k.child, []).append(tables[k.child].join(gone, F.col(k.column) == F.col("_gone"), "left_semi").select(first[k.child]))
        fresh = {}
        for name, parts in found.items():
            rows = distinct(reduce(DataFrame.union, parts).join(known[name], "key", "left_anti"))
            if not rows.isEmpty():
                fresh[name] = rows
                known[name] = cut_lineage(known[name].union(rows))
    return known


def delete_effects(tables: Mapping[str, DataFrame], keys: tuple[ForeignKey, ...], where: Mapping[str, str]) -> dict[str, DataFrame]:
    """Every table with a column ``_effect``: 'delete', 'block' for a remaining row that refers to a deleted one by a restricting key, else NULL."""
    gone = deleted_keys(tables, keys, where)
    out = {}
    for name, df in tables.items():
        hits: dict[str, list] = {"cascade": [F.expr(where[name])] if name in where else [], "restrict": []}
        rows = df
        for i, k in enumerate(k for k in keys if k.child == name):
            rows = rows.join(gone[k.parent].select(F.col("key").alias(f"_gone{i}")), F.col(k.column) == F.col(f"_gone{i}"), "left")
            hits[k.on_delete].append(F.col(f"_gone{i}").isNotNull())
        deleted, blocks = (reduce(lambda a, b: a | b, [F.coalesce(h, F.lit(False)) for h in found], F.lit(False)) for found in hits.values())
        out[name] = rows.withColumn("_effect", F.when(deleted, "delete").when(blocks, "block")).select(*df.columns, "_effect")
    return out


def referential_delete_run(
    spark: SparkSession, data_dir: str | TableStore, keys: tuple[ForeignKey, ...] = ORDER_KEYS, where: Mapping[str, str] | None = None
) -> DataFrame:
    """Delete the rows that ``where`` selects in each table, with all rows that refer to them by cascading keys.

    If any remaining row refers to a deleted one by a restricting key, nothing is written. Otherwise all
    affected tables are published together. Returns how many rows of each key are deleted or block, blocked deletes included.
    """
    where = DEFAULT_DELETES if where is None else where
    store = TableStore.of(spark, data_dir)
    names = dict.fromkeys([*where, *(t for k in keys for t in (k.parent, k.child))])
    tables = {name: load(spark, store, name) for name in names}
    effects = delete_effects(tables, keys, where)
    counts = cut_lineage(reduce(DataFrame.unionByName, [
        rows.where("_effect IS NOT NULL")
        .groupBy(F.lit(name).alias("table_name"), F.col(tables[name].columns[0]).cast("bigint").alias("row_key"), F.col("_effect").alias("effect"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        for name, rows in effects.items()
    ]))
    if counts.where("effect = 'block'").isEmpty():
        affected = [r.table_name for r in counts.select("table_name").distinct().collect()]
        store.commit({name: store.stage(name, effects[name].where("_effect IS NULL").drop("_effect")) for name in affected})
    return counts


REFERENTIAL_DELETE_RUN_SQL = """
WITH c AS (SELECT c_custkey AS k FROM customer WHERE c_acctbal < 0),
p AS (SELECT p_partkey AS k FROM part WHERE p_size = 1),
o AS (SELECT o_orderkey AS k FROM orders WHERE o_custkey IN (SELECT k FROM c)),
l AS (
    SELECT l_orderkey AS k, CASE WHEN l_orderkey IN (SELECT k FROM o WHERE k IS NOT NULL) THEN 'delete'
                                 WHEN l_partkey IN (SELECT k FROM p) THEN 'block' END AS effect
    FROM lineitem
),
e AS (
    SELECT 'customer' AS table_name, k, 'delete' AS effect FROM c UNION ALL SELECT 'part', k, 'delete' FROM p
    UNION ALL SELECT 'orders', k, 'delete' FROM o UNION ALL SELECT 'lineitem', k, effect FROM l WHERE effect IS NOT NULL
)
SELECT table_name, k AS row_key, effect, count(*) AS n_rows FROM e GROUP BY ALL
"""
