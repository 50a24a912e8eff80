"""Catching up on bills, repricing, merging people and loading under rules."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from subledger.operators import adjustments, billing, churn, merging
from subledger.operators.pricing import bill_amounts
from subledger.plans import billing as billing_jobs
from subledger.plans import changes, reports
from subledger.schema import SUBSCRIBERS
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables
from tests.test_examples import tariffs

D = dt.date
SUBSCRIPTION = "cust_plan_id long, customer_id long, plan_id long, start_date date, end_date date"


def test_catch_up_appends_once(spark, data_root):
    path, store = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="bills-")
    new = billing_jobs.billing_catch_up(spark, path, D(2020, 6, 1), store)
    assert new.count() > 0 and billing_jobs.billing_catch_up(spark, path, D(2020, 6, 1), store).count() == 0
    assert len(SnapshotStore(spark, store).versions()) == 1
    # A later month brings only the bills of the months since, with ids that go on.
    more = billing_jobs.billing_catch_up(spark, path, D(2020, 9, 1), store)
    assert {(r.year, r.month) for r in more.collect()} == {(2020, 7), (2020, 8), (2020, 9)}
    assert more.agg(F.min("transaction_id")).first()[0] == new.agg(F.max("transaction_id")).first()[0] + 1


def test_a_customer_with_most_subscriptions_takes_a_row_a_month(spark):
    subs = spark.range(20_000).select(F.col("id").alias("cust_plan_id"), F.lit(7).cast("long").alias("customer_id"), F.lit(1).cast("long").alias("plan_id"),
                                      F.lit(D(2020, 1, 2)).alias("start_date"), F.lit(D(2021, 1, 1)).alias("end_date"))
    plans = tariffs(spark, [(1, 1, "12.00", "Monthly", False, True, False)])
    bills = spark.createDataFrame([(1, 7, 3, 2020), (2, 7, 13, 2020)], "transaction_id long, customer_id long, month int, year int")
    got = {(r.year, r.month): r.total_amount for r in billing.missing_bills(bills, subs, plans, D(2020, 12, 1)).collect()}
    assert got == {(2020, m): Decimal("12.000") for m in range(2, 13) if m != 3}


def test_adjustments_equal_full_repricing(spark, data_root):
    path = f"{data_root}/sf0.001"
    t = Tables(spark, path)
    after = changes.subscription_change_ingest(spark, path)
    amounts = [{r.transaction_id: r.total_amount for r in bill_amounts(t.bills, s, t.tariffs).collect()} for s in (t.subscriptions, after)]
    got = {r.transaction_id: (r.old_amount, r.new_amount) for r in billing_jobs.bill_adjustments(spark, path).collect()}
    assert got == {i: (old, amounts[1][i]) for i, old in amounts[0].items() if old != amounts[1][i]} and got


def test_only_customers_with_changes_are_priced(spark):
    # Made up: customer 1 moves a subscription to customer 2, customer 3 changes nothing.
    subs = spark.createDataFrame([(1, 1, 1, D(2020, 1, 1), D(2020, 3, 1)), (2, 3, 1, D(2020, 1, 1), D(2020, 3, 1))], SUBSCRIPTION)
    plans = tariffs(spark, [(1, 1, "12.00", "Monthly", False, True, False)])
    bills = spark.createDataFrame([(i, c, 2, 2020) for i, c in enumerate((1, 2, 3))], "transaction_id long, customer_id long, month int, year int")
    change = spark.createDataFrame([(5, dt.datetime(2024, 1, 1), "U", 1, 2, 1, D(2020, 1, 1), D(2020, 3, 1))],
                                   "change_id long, changed_at timestamp_ntz, action string, " + SUBSCRIPTION)
    got = {r.transaction_id: r.difference for r in adjustments.bill_adjustments(bills, subs, plans, change).collect()}
    assert got == {0: Decimal("-12.000"), 1: Decimal("12.000")}
    nothing = adjustments.bill_adjustments(bills.limit(0), subs, plans, change)
    assert nothing.count() == 0


def test_merging_again_removes_nobody_and_loses_no_row(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    tables = {name: getattr(t, name) for name in ("subscribers", *merging.MOVED)}
    merged, report = merging.merge_subscribers(tables)
    removed = {r.customer_id: r.kept_customer_id for r in report.collect()}
    assert removed and merged["subscribers"].count() == tables["subscribers"].count() - len(removed)
    assert all(merged[name].count() == tables[name].count() for name in merging.MOVED)
    assert all(merged[name].where(F.col("customer_id").isin(*removed)).isEmpty() for name in merging.MOVED)
    assert merging.duplicate_ids(merged["subscribers"]).isEmpty()


def test_matches_need_equal_names_and_chain(spark):
    # Made-up people.
    rows = [(1, "Ann ", "Lee", "a@x.example", "555-0100-10"), (2, "ANN", "lee", " A@x.example", None), (3, "ann", "Lee", "b@x.example", None),
            (4, "Ann", "Lee", "b@X.example", "555 0100 10"), (5, "Bo", "Lee", "a@x.example", "555-0100-10"), (6, "Ann", "Lee", "", "12"), (7, "Ann", "Lee", "", "12")]
    people = spark.createDataFrame([(i, f, l, "x", "x", "TX", 1, p, e, None) for i, f, l, e, p in rows], SUBSCRIBERS.struct)
    assert {tuple(r) for r in merging.duplicate_ids(people).collect()} == {(2, 1), (3, 1), (4, 1)}


def test_active_customers_follow_gains_and_losses(spark, data_root):
    rows = {(r.sp_id, 12 * r.year + r.month): r for r in reports.provider_churn(spark, f"{data_root}/sf0.01").collect()}
    for (provider, month), r in rows.items():
        before = rows.get((provider, month - 1))
        assert r.active == (before.active if before else 0) + r.gained - r.lost and r.switched <= r.lost


def test_a_customer_moves_between_providers(spark):
    subs = spark.createDataFrame([(1, 5, 1, D(2020, 1, 1), D(2020, 2, 1)), (2, 5, 1, D(2020, 2, 15), D(2020, 4, 30)), (3, 5, 2, D(2020, 4, 5), D(2020, 6, 1))], SUBSCRIPTION)
    plans = tariffs(spark, [(1, 10, "1.00", "Monthly", False, True, False), (2, 20, "1.00", "Monthly", False, True, False)])
    got = {tuple(r) for r in churn.provider_churn(churn.provider_moves(subs, plans)).collect()}
    assert got == {(10, 2020, 1, 1, 1, 0, 0), (10, 2020, 2, 1, 0, 0, 0), (10, 2020, 3, 1, 0, 0, 0), (10, 2020, 4, 1, 0, 0, 0), (10, 2020, 5, 0, 0, 1, 1),
                   (20, 2020, 5, 1, 1, 0, 0), (20, 2020, 6, 1, 0, 0, 0), (20, 2020, 7, 0, 0, 1, 0)}
