"""Exact aggregates over decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(values: Column) -> Column:
    """Mean of the non-NULL values as an exact decimal quotient (NULL if there are none).

    ``avg`` on decimals already rounds to six places; dividing the exact sum
    by the count keeps twenty, so a later rounding to cents rounds once.
    """
    n = F.count(values)
    return F.when(n > 0, F.sum(values) / n.cast("decimal(20,0)"))


def rounded_mean(values: Column, scale: int, type_: str) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places and cast to ``type_``."""
    return F.round(exact_mean(values), scale).cast(type_)
