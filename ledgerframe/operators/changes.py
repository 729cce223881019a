"""Bulk table changes as pure transformations that also report the affected rows.

Parquet tables cannot be updated in place, so an UPDATE, DELETE or INSERT is
a function from the old contents to ``(new contents, changed rows)``; the
caller writes the new contents as a new table version. Predicates follow
SQL: a row is changed only where the predicate is TRUE, a NULL spares it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DoesNotFitError(ValueError):
    """A new value does not fit the declared type of its column."""


def is_true(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def _as_type(value: Column, type_: str) -> Column:
    whole = type_ in ("tinyint", "smallint", "int", "bigint")
    return (F.round(value) if whole else value).cast(type_)


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns on rows where ``where`` is TRUE (all rows without ``where``).

    Every right-hand side sees the old row, as in SQL's ``UPDATE .. SET``.
    Each new value is cast back to its column's type; a fraction is rounded where the column holds whole numbers.
    """
    types = dict(df.dtypes)
    hit = is_true(where) if where is not None else F.lit(True)
    new_cols = {
        name: F.when(hit, _as_type(value, types[name]) if name in types else value).otherwise(
            F.col(name) if name in types else F.lit(None)
        )
        for name, value in assignments.items()
    }
    return df.withColumns(new_cols)


def delete(df: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """Return ``(kept, deleted)``; rows for which ``where`` is NULL are kept."""
    hit = is_true(where)
    return df.where(~hit), df.where(hit)


def require_fits(df: DataFrame, column: str, type_: str) -> None:
    """Raise :class:`DoesNotFitError` if some non-NULL value of ``column`` overflows ``type_``."""
    bad = df.where(F.col(column).isNotNull() & F.col(column).try_cast(type_).isNull())
    if not bad.isEmpty():
        raise DoesNotFitError(f"a value of {column} does not fit {type_}")


def insert_missing(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose key is not yet in ``table`` (INSERT .. WHERE NOT EXISTS)."""
    return rows.join(table.select(*keys), keys, "left_anti")
