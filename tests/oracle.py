"""Compare a Spark job with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import Row


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return decimal.Decimal(str(v)).normalize()
    if isinstance(v, Row):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, Row):
        return _norm(v.asDict(recursive=True))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        if a == b:
            return True
        scale = max(abs(a), abs(b), decimal.Decimal(1))
        return abs(a - b) <= scale * decimal.Decimal("1e-9")
    return a == b


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_matches(spark_df, con, sql: str, max_diff: int = 5) -> int:
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, (names, columns)
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    diffs = []
    if len(got) != len(want):
        diffs.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if not all(_equal(a, b) for a, b in zip(g, w)):
            diffs.append(f"spark {g}\n  duck {w}")
            if len(diffs) >= max_diff:
                break
    assert not diffs, "\n".join(diffs)
    return len(got)
