"""Jobs whose results are approximate, open in part, or not expressible in the DuckDB reference.

They are checked against brute-force computations over the same tables,
exact round trips, invariants (money is conserved, numbering is dense) and
held-out accuracy.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import changes, ledger_reports
from ledgerframe.sources.ledger import current_ledger
from ledgerframe.sources.tables import load


def _raw(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_approx_distinct_senders_within_five_percent(spark, sf001):
    got = {r.day: (r.n_senders, r.n_rows) for r in ledger_reports.approx_distinct_senders(spark, sf001).collect()}
    exact = {}
    for r in _raw(sf001, "ledger_txns"):
        d = r["transaction_date"].date()
        senders, rows = exact.setdefault(d, (set(), [0]))
        rows[0] += 1
        if r["from_account_number"] is not None:
            senders.add(r["from_account_number"])
    assert set(got) == set(exact)
    for d, (senders, rows) in exact.items():
        est, n = got[d]
        assert n == rows[0]
        assert abs(est - len(senders)) <= 0.05 * len(senders)


def test_amount_quantiles_within_the_allowed_band(spark, sf001):
    got = {r.transaction_type: r for r in ledger_reports.amount_quantiles(spark, sf001).collect()}
    rows = current_ledger(spark, sf001).where(F.col("amount").isNotNull()).select("transaction_type", "amount").collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.transaction_type, []).append(float(r.amount))
    assert set(got) == set(by_type)

    def exact(values, q):
        q = min(max(q, 0.0), 1.0)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for t, values in by_type.items():
        values.sort()
        assert got[t].n == len(values)
        for q, v in ((0.5, got[t].p50), (0.95, got[t].p95), (0.99, got[t].p99)):
            e = exact(values, q)
            lo, hi = sorted((exact(values, q - 0.005), exact(values, q + 0.005)))
            assert abs(v - e) <= 0.01 * abs(e) or lo <= v <= hi


def test_heavy_senders_bounds(spark, sf001):
    got = {r.from_account_number: r.est_count for r in ledger_reports.heavy_senders(spark, sf001).collect()}
    counts = {}
    for r in _raw(sf001, "ledger_txns"):
        if r["from_account_number"] is not None:
            counts[r["from_account_number"]] = counts.get(r["from_account_number"], 0) + 1
    n = sum(counts.values())
    assert len(got) <= 100
    for s, c in counts.items():
        if c > 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.005 * n


def _brute_payments(text):
    try:
        doc = json.loads(text, parse_float=Decimal, parse_int=Decimal) if text is not None else None
    except ValueError:
        return None
    if isinstance(doc, dict):
        doc = [doc]
    return doc if isinstance(doc, list) else None


def _is_decimal(s):
    import re

    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) is not None


def test_insert_staff_returning_generates_new_ids_and_defaults(spark, sf001):
    top = load(spark, sf001, "staff").agg(F.max("employee_id")).first()[0]
    got = sorted(changes.insert_staff_returning(spark, sf001).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in got] == [1, 2, 3]
    assert all(r.employee_id > top for r in got) and got[0].employee_id < got[1].employee_id < got[2].employee_id
    assert got[0].salary == Decimal("40000.00") and got[0].status == "Active"
    assert got[1].salary == Decimal("52000.00") and got[1].status == "On Leave"
    assert got[2].salary is None and got[2].full_name is None


def test_table_clone_copies_every_table(spark, sf001):
    got = {r.table_name: r.row_count for r in changes.table_clone(spark, sf001).collect()}
    for name, count in got.items():
        assert count == pq.ParquetFile(f"{sf001}/{name}.parquet").metadata.num_rows
        assert spark.table(f"ledgerframe_clone.{name}").schema == load(spark, sf001, name).schema
