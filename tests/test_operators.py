"""Operators on small rows built here, including NULLs, ties, repeats and edge values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerframe.functions.columns import completed_years, days_div_365, signed_completed_years
from ledgerframe.operators.changes import delete, update
from ledgerframe.operators.graph import CycleError, chain_tops, transitive_closure
from ledgerframe.operators.ids import assign_ids
from ledgerframe.operators.rangejoin import join_earlier
from ledgerframe.operators.ranking import rank_by_value
from ledgerframe.plans.layout import json_contains, search_json_rows, search_text

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _brute_trailing(rows, span=dt.timedelta(hours=1)):
    out = {}
    for rid, key, ts in rows:
        if key is None or ts is None:
            out[rid] = None
        else:
            out[rid] = sum(1 for _, k, t in rows if k == key and t is not None and ts - span <= t <= ts)
    return out


def test_eleven_transactions_a_minute_apart_only_the_eleventh_is_rapid(spark):
    from ledgerframe.plans.ledger_reports import LABEL_LARGE, LABEL_NORMAL, LABEL_RAPID, label_activity

    rows = [(i, "KZ1", None, Decimal("10.0000"), T0 + dt.timedelta(minutes=i)) for i in range(11)]
    rows += [(100, "KZ2", None, Decimal("5000000.0000"), T0), (101, "KZ2", None, Decimal("5000000.0001"), T0),
             (102, None, None, None, T0)]
    df = spark.createDataFrame(
        rows, "transaction_id bigint, from_account_number string, to_account_number string, "
              "amount decimal(20,4), transaction_date timestamp_ntz"
    )
    got = {r.transaction_id: r.activity_status for r in label_activity(df).collect()}
    assert [got[i] for i in range(11)] == [LABEL_NORMAL] * 10 + [LABEL_RAPID]
    assert got[100] == LABEL_NORMAL and got[101] == LABEL_LARGE and got[102] == LABEL_NORMAL


def test_assign_ids_is_dense_and_independent_of_partitioning(spark):
    rows = [(i, T0 + dt.timedelta(seconds=(i * 7919) % 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz")
    expected = {r[0]: n for n, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    for parts in (1, 3, 8):
        got = {r.id: r.seq_id for r in assign_ids(df.repartition(parts), ["ts", "id"], partitions=parts).collect()}
        assert got == expected


def test_chain_tops_follows_links_and_marks_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9), (10, 4)]
    df = spark.createDataFrame(rows, "id bigint, mgr bigint")
    got = {r.id: (r.top, r.depth) for r in chain_tops(df, "id", "mgr").collect()}
    assert got[1] == (1, 0) and got[4] == (1, 3) and got[10] == (1, 4)
    assert got[5] == (5, 0)
    assert got[6] == (None, None) and got[7] == (None, None) and got[8] == (None, None) and got[9] == (None, None)


def test_transitive_closure_shortest_depth_and_cycle_rejection(spark):
    edges = spark.createDataFrame(
        [("u1", "r1"), ("r1", "r2"), ("r2", "r3"), ("u1", "r3"), ("u2", "r2"), (None, "r1")],
        "member string, role string",
    )
    got = {(r.member, r.role): r.depth for r in transitive_closure(edges).collect()}
    assert got == {("u1", "r1"): 1, ("r1", "r2"): 1, ("r2", "r3"): 1, ("u1", "r3"): 1, ("u2", "r2"): 1,
                   ("u1", "r2"): 2, ("r1", "r3"): 2, ("u2", "r3"): 2}
    cyclic = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "member string, role string")
    with pytest.raises(CycleError):
        transitive_closure(cyclic, reject_cycles=True)


def test_transitive_closure_of_long_chains_and_rings(spark):
    links = [(f"c{i}", f"c{i + 1}") for i in range(11)] + [("c2", "c7")] + [(f"o{i}", f"o{(i + 1) % 5}") for i in range(5)]
    steps, expected = {}, {}
    for a, b in links:
        steps.setdefault(a, set()).add(b)
    for start in steps:
        seen, layer, depth = {start}, {start}, 0
        while layer:
            depth += 1
            layer = {b for a in layer for b in steps.get(a, ())} - seen
            seen |= layer
            expected |= {(start, b): depth for b in layer}
    got = {(r.member, r.role): r.depth for r in transitive_closure(spark.createDataFrame(links, "member string, role string")).collect()}
    assert got == expected
    for size in (2, 3, 4, 5, 6, 9):
        ring = [(f"o{i}", f"o{(i + 1) % size}") for i in range(size)]
        with pytest.raises(CycleError):
            transitive_closure(spark.createDataFrame(ring, "member string, role string"), reject_cycles=True)


def test_rank_by_value_equals_sql_rank_with_nulls_first(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["x", "y", None]), rng.choice([None, 1, 2, 2, 3, 5])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    expected = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}
    got = {r.id: r["rank"] for r in rank_by_value(df, "g", "v").collect()}
    assert got == expected


def test_update_and_delete_follow_sql_null_rules(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, v int")
    kept, gone = delete(df, F.col("v") > 15)
    assert sorted(r.id for r in kept.collect()) == [1, 2] and [r.id for r in gone.collect()] == [3]
    up = update(df, {"v": F.col("v") * 2 + F.col("id")}, F.col("v") < 20)
    assert sorted((r.id, r.v) for r in up.collect()) == [(1, 21), (2, None), (3, 30)]


def test_calendar_and_365_day_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(2000, 6, 15), dt.date(2018, 6, 14)), (dt.date(2025, 3, 1), dt.date(2020, 1, 15))],
        "a date, b date",
    )
    r = df.select(completed_years("a", "b").alias("y"), signed_completed_years("a", "b").alias("s"),
                  days_div_365("a", "b").alias("d")).collect()
    assert [x.y for x in r[:3]] == [0, 1, 17]
    assert r[3].s == -5
    six_five_seven_zero = spark.createDataFrame([(dt.date(2000, 1, 1),)], "a date").select(
        days_div_365(F.col("a"), F.date_add("a", 6570)).alias("ok"), days_div_365(F.col("a"), F.date_add("a", 6569)).alias("no")
    ).first()
    assert six_five_seven_zero.ok == 18 and six_five_seven_zero.no == 17


def test_json_containment_search(spark):
    # Audit payloads made up for the test.
    rows = [(1, '{"a": 1500.50, "b": "x", "meta": {"c": "api", "r": 2}}'), (2, '{"b": "x", "a": 1500.5}'),
            (3, '{"a": "1500.5", "b": "x"}'), (4, "not json"), (5, None), (6, "{}"), (7, '{"a": null, "b": "x"}')]
    df = spark.createDataFrame(rows, "id int, j string")

    def ids(q):
        return sorted(r.id for r in search_json_rows(df, "j", q).collect())

    assert ids({"a": Decimal("1500.5"), "b": "x"}) == [1, 2]
    assert ids({"meta": {"c": "api"}}) == [1]
    assert ids({"a": None}) == [7]
    assert ids({}) == [1, 2, 3, 6, 7]
    assert json_contains is not None


def test_search_text_matches_substrings_case_sensitively(spark):
    rows = [(1, "Перевод за fee"), (2, "FEE"), (3, None), (4, "ab cd"), (5, "café")]
    df = spark.createDataFrame(rows, "id int, d string")
    got = sorted((r.term, r.id) for r in search_text(df, "d", ["fee", "Перевод", "ab", "é"]).collect())
    # Row 5 spells "é" as "e" plus a combining accent, so the composed term does not match it.
    assert got == sorted([("fee", 1), ("Перевод", 1), ("ab", 4)])


def test_join_earlier_equals_direct_comparison(spark):
    edges = [None, -(2**63), -5, -1, 0, 1, 2**62, 2**63 - 1]
    left = [(i, s) for i, s in enumerate([*range(0, 400, 7), *edges])]
    right = [(f"o{i}", c) for i, c in enumerate([*range(0, 300, 11), *edges])]
    expected = sorted((i, o) for i, s in left for o, c in right if s is not None and c is not None and c < s)
    pairs = join_earlier(
        spark.createDataFrame(left, "lid int, seq bigint"), spark.createDataFrame(right, "obj string, created bigint"),
        "seq", "created",
    )
    assert sorted((r.lid, r.obj) for r in pairs.collect()) == expected
