"""What jobs write: all tables of a job together, once, and with exact values. Expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators.changes import update
from ledgerframe.plans import  changes, checks, ledger_reports, referential, trail
from ledgerframe.plans.layout import search_json_rows
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import SCHEMAS, load


def tables(spark, folder, **rows) -> str:
    """A data folder whose tables hold the given rows, each a dict of the columns that matter."""
    for name, schema in SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        full = [tuple(r.get(c) for c in empty.columns) for r in rows.get(name, [])]
        spark.createDataFrame(full, empty.schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def books(spark, sf0001):
    """A new store on the smallest source tables."""
    return TableStore(spark, sf0001)


def ids(df, column=None) -> list:
    return sorted((r[0] for r in df.select(column or df.columns[0]).collect()), key=lambda i: (i is not None, i))


def test_an_unfinished_run_is_not_seen(spark, tmp_path, monkeypatch):
    store = TableStore(spark, root=str(tmp_path / "store"))
    store.write_all({"one": (spark.range(3), ()), "two": (spark.range(3), ())})
    stage = TableStore.stage

    def stop(self, table, df, *rest):
        staged = stage(self, table, df, *rest)
        if table == "two":
            raise RuntimeError("stopped")
        return staged

    monkeypatch.setattr(TableStore, "stage", stop)
    with pytest.raises(RuntimeError):
        store.write_all({"one": (spark.range(9), ()), "two": (spark.range(9), ())})
    with pytest.raises(RuntimeError):
        store.append("two", spark.range(9))
    again = TableStore(spark, root=str(tmp_path / "store"))
    assert (again.read("one").count(), again.read("two").count()) == (3, 3)


def test_an_append_writes_only_the_new_rows(spark, sf0001, tmp_path):
    store = TableStore(spark, sf0001, str(tmp_path / "store"))
    before = store.read("staff")
    changes.insert_staff_returning(spark, store)
    written = spark.read.parquet(f"{tmp_path}/store/staff")
    assert written.count() == 3 and store.read("staff").count() == before.count() + 3
    assert store.read("staff").schema == before.schema


def test_batches_are_appended_once(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "store"))
    for batch in ("a", "b", "a"):
        store.append("log", spark.range(5), batch)
    assert store.read("log").count() == 10
    store.write("log", spark.range(2))
    store.append("log", spark.range(1))
    assert ids(store.read("log")) == [0, 0, 1]
    with pytest.raises(LookupError):
        store.read("none")


def test_partitions_are_replaced_alone(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "store"))
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "n int, day int")
    store.write("t", rows((1, 1), (2, 2), (3, 3), (4, None)), ["day"])
    for new, days in ((rows((20, 2), (21, 2)), [2]), (rows((30, 3)), [2, 3]), (rows((31, 3), (10, 1)), [1, 3])):
        store.commit({"t": store.stage_parts("t", new, "day", days)})
    assert sorted((r.n, r.day) for r in store.read("t").collect()) == [(4, None), (10, 1), (31, 3)]
    store.commit({"t": {**store.stage("t", rows((5, 5)), ["day"]), "kind": "append"}})
    assert ids(store.read("t"), "n") == [4, 5, 10, 31]


def test_changes_build_on_each_other(spark, sf001):
    books = TableStore(spark, sf001)
    old = {r.employee_id: r.salary for r in load(spark, sf001, "staff").where("status = 'Active'").collect()}
    changes.salary_raise(spark, books)
    gone = ids(changes.delete_terminated_staff(spark, books))
    staff = {r.employee_id: r for r in books.read("staff").collect()}
    assert gone and not staff.keys() & set(gone)
    assert all(staff[i].salary == (s and (s * Decimal("1.10")).quantize(Decimal("0.01"), "ROUND_HALF_UP")) for i, s in old.items())
    changes.delete_in_subquery(spark, books)
    assert books.read("assignments").join(books.read("staff").where("status = 'Terminated'"), "employee_id").isEmpty()


def test_cascade_writes_all_three_tables(spark, tmp_path):
    folder = tables(
        spark, tmp_path / "data",
        departments=[{"dept_id": 101, "dept_name": "A"}, {"dept_id": 109, "dept_name": "B"}],
        projects=[{"project_id": 1, "dept_id": 101}, {"project_id": 2, "dept_id": 109}, {"project_id": 3}],
        assignments=[{"assignment_id": i, "project_id": p} for i, p in enumerate([1, 1, 2, 3, None])],
    )
    store = TableStore(spark, folder)
    checks.cascade_delete_run(spark, store)
    assert [ids(store.read(t)) for t in ("departments", "projects", "assignments")] == [[109], [2, 3], [2, 3, 4]]


def test_archive_and_missing_accounts_are_done_once(spark, books, sf0001):
    changes.archive_closed_accounts(spark, books)
    assert changes.archive_closed_accounts(spark, books).isEmpty()
    archived, accounts = books.read("accounts_archive"), load(spark, sf0001, "bank_accounts")
    assert archived.count() + books.read("bank_accounts").count() == accounts.count()
    assert not changes.insert_if_absent(spark, books).isEmpty()
    assert changes.insert_if_absent(spark, books).isEmpty()
    now = books.read("bank_accounts")
    assert now.where("customer_id IS NULL OR opened_at IS NULL").isEmpty()
    assert now.count() == now.select("account_id").distinct().count()


@pytest.fixture
def far_batches(spark, tmp_path) -> str:
    """Five batches of three payments, one of them bad. Their ids are near the largest number or agree in their lower 40 bits."""
    return tables(
        spark, tmp_path / "data",
        bank_accounts=[{"account_id": 1, "account_number": "A", "balance": Decimal(100)}],
        payroll_batches=[
            {"batch_id": b, "company_account_number": "A", "payments": '[{"amount": 1}, {"amount": "x"}, {"amount": 2}]', "submitted_at": dt.datetime(2024, 5, 1)}
            for b in (7, 7 + (1 << 40), 15 << 35, (1 << 63) - 1, -5)
        ],
    )


def check_booked(store, log) -> None:
    booked = ids(store.read("ledger_txns"), "transaction_id")
    assert len(booked) == len(set(booked)) == 10 and store.read(log).count() == 15


def test_deletes_spread_over_three_levels_and_stop_at_restricting_keys(spark, tmp_path):
    """Departments > staff > staff (their manager) and assignments; projects restrict."""
    folder = tables(
        spark, tmp_path / "data",
        departments=[{"dept_id": d, "dept_name": "A"} for d in (1, 2, 3)],
        staff=[{"employee_id": e, "dept_id": d, "manager_id": m} for e, d, m in [(10, 1, None), (11, 2, 10), (12, 2, 11), (13, 3, 13), (14, None, None)]],
        projects=[{"project_id": 5, "dept_id": 2}, {"project_id": 6, "dept_id": 3}],
        assignments=[{"assignment_id": a, "employee_id": e, "project_id": p} for a, e, p in [(1, 12, 5), (1, 14, 6), (2, None, 5), (3, 13, 6)]],
    )
    key = referential.ForeignKey
    keys = (
        key("staff", "dept_id", "departments", "cascade"), key("staff", "manager_id", "staff", "cascade"), key("assignments", "employee_id", "staff", "cascade"),
        key("projects", "dept_id", "departments"), key("assignments", "project_id", "projects"),
    )
    store = TableStore(spark, folder)
    run = lambda where: sorted(map(tuple, referential.referential_delete_run(spark, store, keys, where).collect()))
    staff = [("staff", e, "delete", 1) for e in (10, 11, 12)]
    assert run({"departments": "dept_id = 1"}) == [("assignments", 1, "delete", 1), ("departments", 1, "delete", 1), *staff]
    assert ids(store.read("staff")) == [13, 14] and ids(store.read("assignments")) == [1, 2, 3]
    assert run({"departments": "dept_id = 3", "projects": "project_id = 5"}) == [
        ("assignments", 2, "block", 1), ("assignments", 3, "delete", 1), ("departments", 3, "delete", 1),
        ("projects", 5, "delete", 1), ("projects", 6, "block", 1), ("staff", 13, "delete", 1),
    ]
    assert ids(store.read("departments")) == [2, 3] and ids(store.read("staff")) == [13, 14]
    assert run({}) == []


def test_joins_of_the_trail_do_not_shuffle_the_ledger_again(spark):
    rows = trail.kept_by(spark.range(100).selectExpr("CAST(id % 7 AS string) AS account", "id % 3 AS stretch"), ["account", "stretch"])
    paid = spark.range(20).selectExpr("CAST(id AS string) AS payer", "id % 3 AS at").hint("merge")
    joined = rows.join(paid, (F.col("account") == F.col("payer")) & (F.col("stretch") == F.col("at")))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    rows.unpersist()
    assert "SortMergeJoin" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1  # that of the payments


def test_money_trail_follows_circles_and_ties(spark):
    """Against a search that looks at every pair, on made-up payments among few accounts."""
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (i, rng.choice("abcd") if rng.random() < 0.95 else None, rng.choice("abcd") if rng.random() < 0.9 else None, None, start + dt.timedelta(hours=rng.randrange(0, 900)))
        for i in range(400)
    ] + [(1000, "x", "y", None, start), (1001, "y", "z", None, start + dt.timedelta(hours=5)), (1002, "y", "z", None, start), (1003, "z", "z", None, start + dt.timedelta(hours=10, microseconds=1))]
    flagged = {1000, 3, 77}
    for window in (24, 5):
        want, front, hops = dict.fromkeys(flagged, 0), [r for r in rows if r[0] in flagged], 0
        while front:
            hops += 1
            front = [t for t in rows if t[0] not in want and any(p[2] is not None and p[2] == t[1] and dt.timedelta(0) < t[4] - p[4] <= dt.timedelta(hours=window) for p in front)]
            want.update((t[0], hops) for t in front)
        df = spark.createDataFrame(rows, "transaction_id bigint, from_account_number string, to_account_number string, amount decimal(20,4), transaction_date timestamp_ntz")
        is_flagged = F.col("transaction_id").isin(*flagged)
        got = {r.transaction_id: r.hops for r in trail.money_trail(df.where(~is_flagged), df.where(is_flagged), window).collect()}
        assert got == want and (window == 5 or max(got.values()) > 1)


def test_updates_round_into_whole_numbers(spark):
    rows = spark.createDataFrame([(5,), (None,)], "n int")
    assert [r.n for r in update(rows, {"n": F.col("n") * 1.5}).collect()] == [8, None]


def test_search_finds_numbers_by_value_and_any_key(spark):
    texts = [
        '{"a": 1e-12}', '{"a": 0.0}', '{"a": 0}', '{"a": 1e30}', '{"a": 1000000000000000000000000000000}', '{"a": 1e300}', '{"a": "0"}',
        """{"it's": {"b.c": 1500.50, "": null}}""", '{"$": true, "[0]": 12345678901234567.25}', '{"[0]": 12345678901234567.5}',
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, j string")
    found = lambda query: ids(search_json_rows(rows, "j", query))
    assert found({"a": 0}) == [1, 2] and found({"a": 1e30}) == [3, 4] and found({"a": Decimal("1e300")}) == [5]
    assert found({"it's": {"b.c": 1500.5}}) == found({"it's": {"": None}}) == [7]
    assert found({"$": True}) == [8] and found({"[0]": Decimal("12345678901234567.25")}) == [8]


def test_heavy_senders_reject_a_limit_that_could_cut(spark, sf0001):
    with pytest.raises(ValueError, match="raise top"):
        ledger_reports.heavy_senders(spark, sf0001, min_share=0.001, top=100)


def test_rows_inserted_through_a_view_are_all_written_or_none(spark, tmp_path):
    """The people are made up for the test."""
    known = {"employee_id": 1, "first_name": "Aigul", "last_name": "Omarova", "dept_id": 102, "salary": Decimal("50000.00")}
    folder = tables(spark, tmp_path / "in", staff=[known])
    rows = [(1, "A", "B", 102, "1.00"), (7, "C", "D", 102, "2.00"), (7, "E", "F", 103, "3.00"), (None, "G", "H", 102, None), (8, "I", "J", None, "4.00"), (9, "K", "L", 102, "5.00")]
    store = TableStore(spark, folder)
    refused = changes.view_insert(spark, store, rows, view_dept=102).orderBy("row_no").collect()
    assert [r.reason for r in refused] == ["bad_id", "bad_id", "bad_id", "bad_id", "outside_view", "ok"]
    assert not any(r.inserted for r in refused) and not store.published("staff")
    assert [tuple(r) for r in changes.view_insert(spark, store).collect()] == [(1, 6, "ok", True)]
    stored = {r.employee_id: r for r in store.read("staff").collect()}
    assert set(stored) == {1, 6} and stored[6].status == "Active" and stored[6].salary == Decimal("58000.00") and stored[6].email is None


def test_staff_changes_publish_kept_and_archived_rows(spark, tmp_path):
    """The people are made up for the test."""
    old, new = dt.date(2015, 1, 1), dt.date(2022, 1, 1)
    staff = [
        {"employee_id": i, "first_name": "A", "last_name": "B", "dept_id": d, "salary": s and Decimal(s), "hire_date": h, "status": t}
        for i, d, s, h, t in [
            (1, 1, "60000.00", old, "Terminated"), (2, 2, "100.05", new, "Terminated"), (3, 1, "100.00", new, "Terminated"),
            (4, 1, "1000.00", new, "Inactive"), (5, None, None, old, None),
        ]
    ]
    depts = [{"dept_id": 1, "dept_name": "IT"}, {"dept_id": 2, "dept_name": "Sales"}]
    folder = tables(spark, tmp_path / "in", staff=staff, departments=depts)
    want = {
        1: ("71000.00", "Senior", "kept"), 2: ("126.57", "Promoted", "kept"), 3: ("110.00", "Terminated", "deleted"),
        4: ("6100.00", "Inactive", "archived"), 5: (None, None, "kept"),
    }
    store = TableStore(spark, folder)
    got = {r.employee_id: (r.salary and str(r.salary), r.status, r.outcome) for r in changes.staff_change_run(spark, store).collect()}
    assert got == want
    assert ids(store.read("staff")) == [1, 2, 5] and ids(store.read("staff_archive")) == [4]
