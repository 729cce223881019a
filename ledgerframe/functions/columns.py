"""Column helpers shared by the reports.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first || ' ' || last``, NULL when either part is NULL, blanks kept."""
    return F.concat(col(first), F.lit(" "), col(last))


def dec(value: str, precision: int, scale: int) -> Column:
    """An exact decimal literal (a Python float would turn the result into a double)."""
    return F.lit(Decimal(value)).cast(f"decimal({precision},{scale})")


def round_to(c: str | Column, scale: int, type_: str | None = None) -> Column:
    """Round half away from zero (``round`` on decimals), optionally cast to ``type_``."""
    r = F.round(col(c), scale)
    return r.cast(type_) if type_ else r


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Completed calendar years from ``start`` to ``end`` (``start <= end``).

    One less than the year difference when ``end`` falls before the
    anniversary in its year; a 29 February anniversary is reached on 1 March
    in other years, which comparing (month, day) pairs gives for free.
    """
    s, e = col(start), col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)


def signed_completed_years(start: str | Column, end: str | Column) -> Column:
    """Completed calendar years, negative (truncated toward zero) when ``start > end``."""
    s, e = col(start), col(end)
    return F.when(s <= e, completed_years(s, e)).otherwise(-completed_years(e, s))


def days_div_365(start: str | Column, end: str | Column) -> Column:
    """Whole 365-day years between two dates: day difference divided by 365, truncated."""
    d = F.datediff(col(end), col(start))
    return ((d - d % 365) / 365).cast("int")


def rtrim_code(c: str | Column) -> Column:
    """Currency codes compare right-trimmed with their case kept."""
    return F.rtrim(col(c))
