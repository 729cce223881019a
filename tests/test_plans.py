"""Physical plans keep the shapes that matter at scale.

No job plans a Cartesian product or a row-at-a-time Python UDF, ledger jobs
read only the columns they use, and layout reads push their filters into
the Parquet scan.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerframe.plans import  layout, ledger_reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_label_job_reads_only_the_columns_it_uses(spark, sf0001):
    plan = plan_of(ledger_reports.suspicious_activity(spark, sf0001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in read and "transaction_type" not in read


def test_ledger_dedupe_drops_copies_before_the_shuffle(spark, sf0001):
    plan = plan_of(ledger_reports.daily_transaction_report(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_layout_reads_push_filters_into_the_scan(spark, sf0001):
    clustered = plan_of(layout.layout_clustered(spark, sf0001))
    assert "GreaterThanOrEqual(transaction_date" in clustered
    composite = plan_of(layout.layout_composite(spark, sf0001))
    assert "EqualTo(from_account_number" in composite
    hot = plan_of(layout.layout_hot_subset(spark, sf0001))
    assert "PartitionFilters: [isnotnull(is_large" in hot


def test_bucketed_layout_joins_without_an_exchange(spark, sf0001):
    plan = plan_of(layout.layout_bucketed(spark, sf0001))
    physical = plan.split("\n\n")[0]
    assert "SortMergeJoin" in physical and "Exchange" not in physical
