"""Jobs rerun after a stop: nothing is appended, applied or audited twice."""

import tempfile

from subledger.plans import billing, changes
from subledger.sources.change_table import ChangeTable
from subledger.sources.tables import Tables


def test_billing_run_appends_once(spark, data_root):
    path = f"{data_root}/sf0.001"
    store = tempfile.mkdtemp(prefix="bills-")
    first = billing.issue_first_bills(spark, path, store)
    again = billing.issue_first_bills(spark, path, store)
    assert sorted(first.collect()) == sorted(again.collect())
    bills = Tables(spark, path).bills
    assert billing.bills_with_issued(spark, path, store).count() == bills.count() + first.count()
    ids = [r.transaction_id for r in first.collect()]
    top = bills.agg({"transaction_id": "max"}).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_later_runs_bill_only_new_subscriptions(spark, data_root):
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="tables-")
    t, store = Tables(spark, source), tempfile.mkdtemp(prefix="bills-")
    for name in ("bills", "tariffs"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    t.subscriptions.where("cust_plan_id % 2 = 0").write.parquet(f"{folder}/subscriptions.parquet")
    first = billing.issue_first_bills(spark, folder, store).count()
    t.subscriptions.where("cust_plan_id % 2 = 1").write.mode("append").parquet(f"{folder}/subscriptions.parquet")
    ids = [r.transaction_id for r in billing.issue_first_bills(spark, folder, store).collect()]
    eligible = t.subscriptions.where("customer_id is not null and start_date is not null").count()
    assert 0 < first < len(ids) == len(set(ids)) == eligible == billing.issue_first_bills(spark, folder, store).count()


def test_audit_trail_survives_a_rerun(spark, data_root):
    store = tempfile.mkdtemp(prefix="audit-")
    rows = [changes.subscriber_audit_trail(spark, f"{data_root}/sf0.001", store).count() for _ in range(2)]
    assert rows[0] == rows[1] > 0


def test_ingest_resumes_without_reapplying(spark, data_root):
    path = f"{data_root}/sf0.01"
    store_dir = tempfile.mkdtemp(prefix="ingest-")
    first = changes.ingest_subscribers(spark, path, store_dir)
    snapshot, audited = sorted(first.current().collect()), sorted(first.audit().collect())
    again = changes.ingest_subscribers(spark, path, store_dir)
    assert len(again.store.versions()) == 1
    assert sorted(again.current().collect()) == snapshot
    assert sorted(again.audit().collect()) == audited


def test_a_second_ingest_may_bring_older_changes(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    once, twice = (ChangeTable(spark, tempfile.mkdtemp(prefix="ingest-"), "subscription", t.subscriptions) for _ in range(2))
    once.apply(t.change_feed)
    for part in (1, 0):
        twice.apply(t.change_feed.where(f"change_id % 2 = {part}"))
    assert sorted(once.current().collect(), key=str) == sorted(twice.current().collect(), key=str)
    assert sorted(once.audit().collect(), key=str) == sorted(twice.audit().collect(), key=str)
