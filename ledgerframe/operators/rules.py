"""Integrity rules evaluated as validation jobs that return their violations.

Row rules (a predicate per row) share one scan: every rule becomes one
element of an array of ``(rule, failed)`` structs and only failures are
exploded. Set rules (uniqueness, foreign keys) aggregate first and join
back, so a key held by many rows costs one aggregated row per map task.

SQL semantics apply throughout: a check passes when its predicate is NULL,
except for not-NULL rules, and keys with a NULL part never clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_violations(
    df: DataFrame, key: str | Column, rules: Sequence[tuple[str, Column, Column | None]]
) -> DataFrame:
    """``(rule, key, value)`` for each row and each rule ``(name, failed, value)`` whose test is TRUE.

    ``failed`` is the negation of the check; NULL counts as passing.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(failed, F.lit(False)).alias("failed"),
                (value if value is not None else F.lit(None)).cast("string").alias("value"),
            )
            for name, failed, value in rules
        ]
    )
    return (
        df.select(key_col.alias("_key"), F.explode(F.filter(checks, lambda c: c["failed"])).alias("c"))
        .select("c.rule", "_key", "c.value")
    )


def duplicated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (keys with a NULL part excluded), with their row count."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def rows_with_duplicated_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows whose (non-NULL) key occurs on more than one row."""
    return df.join(duplicated_keys(df, cols).select(*cols), list(cols), "left_semi")


def missing_references(child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``ref`` has no parent row with that ``parent_key``."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    present = child.where(F.col(ref).isNotNull())
    return present.join(keys, present[ref] == keys["_pk"], "left_anti")
