"""One key holding a third of all rows: results stay exact and the heavy
steps partition that key's rows by (key, chunk), not by key alone."""

import datetime as dt

from pyspark.sql import functions as F

from subledger.operators.replay import replay
from subledger.operators.spans import coverage_spans
from tests.test_replay import BASE_SCHEMA, CHANGE_SCHEMA, IMAGE, fold

HOT = 1


def hot_changes(n_hot=600, n_other=1200):
    start = dt.datetime(2024, 1, 1)
    rows, cid = [], 0
    for i in range(n_hot):
        cid += 1
        rows.append((cid, start + dt.timedelta(hours=13 * i), "IUUD"[i % 4], HOT, f"h{i}", "x"))
    for i in range(n_other):
        cid += 1
        rows.append((cid, start + dt.timedelta(hours=7 * i), "IUD"[i % 3], 2 + i % 300, f"o{i}", "y"))
    return rows


def test_hot_key_replay_is_exact(spark):
    base = [(k, f"n{k}", "b") for k in range(1, 200)]
    changes = hot_changes()
    snap, applied = replay(spark.createDataFrame(base, BASE_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA),
                           "customer_id", IMAGE)
    want_snap, want_applied = fold(base, changes)
    assert sorted(tuple(r) for r in snap.collect()) == want_snap
    got = sorted(tuple(r) for r in applied.select("change_id", "action", "customer_id", *IMAGE).collect())
    assert got == want_applied


def test_hot_key_windows_split_by_chunk(spark):
    subs = spark.createDataFrame(
        [(i, HOT, dt.date(2020, 1, 1) + dt.timedelta(days=3 * i), dt.date(2020, 1, 1) + dt.timedelta(days=3 * i + 2))
         for i in range(300)], "cust_plan_id long, customer_id long, start_date date, end_date date")
    plan = coverage_spans(subs)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id#" in plan and "__chunk" in plan
    window_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert any("__chunk" in line for line in window_exchanges), window_exchanges


def test_hot_key_spans_are_exact(spark):
    rows = []
    for i in range(400):
        s = dt.date(2015, 1, 1) + dt.timedelta(days=5 * i)
        e = s + dt.timedelta(days=(3 if i % 7 else 9))
        rows.append((i, HOT, s, e))
    df = spark.createDataFrame(rows, "cust_plan_id long, customer_id long, start_date date, end_date date")
    got = sorted((r.span_start, r.span_end, r.subscriptions) for r in coverage_spans(df).collect())
    ordered = sorted(rows, key=lambda r: (r[2], r[3]))
    want, cur = [], None
    for _, _, s, e in ordered:
        if cur and s <= cur[1] + dt.timedelta(days=1):
            cur = (cur[0], max(cur[1], e), cur[2] + 1)
        else:
            if cur:
                want.append(cur)
            cur = (s, e, 1)
    want.append(cur)
    assert got == want
    assert df.where(F.col("customer_id") == HOT).count() == 400
