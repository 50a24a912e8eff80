"""A change table after many small steps equals one run, and its reads and
its numbering don't grow with the steps."""

import tempfile

import pytest

from subledger.sources.change_table import ChangeTable
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables


def test_versions_take_in_earlier_ones(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    for n in range(1, 12):
        store.append({"rows": spark.range(n, n + 1)}, lambda name, rows: rows, first={"base": spark.range(3)})
        assert sorted(r.id for r in store.appended("rows").collect()) == list(range(1, n + 1))
        folders = {f.split("/v")[-1].split("/")[0] for f in store.appended("rows").inputFiles()}
        assert len(folders) == n.bit_count()
    again = SnapshotStore(spark, store.root)
    assert again.appended("rows").count() == 11 and again.read("base").count() == 3


@pytest.mark.parametrize("order", ["change_id", "xxhash64(change_id)"])
def test_many_steps_equal_one(spark, data_root, order):
    t = Tables(spark, f"{data_root}/sf0.001")
    once, steps = (ChangeTable(spark, tempfile.mkdtemp(prefix="ingest-"), "subscriber", t.subscribers) for _ in range(2))
    once.apply(t.change_feed)
    feed = t.change_feed.selectExpr("*", f"ntile(6) over (order by {order}) as part")
    for part in range(1, 7):
        steps.apply(feed.where(f"part = {part}").drop("part"))
        if part % 2:
            steps.audit().count()
    assert sorted(once.current().collect(), key=str) == sorted(steps.current().collect(), key=str)
    assert sorted(once.audit().collect(), key=str) == sorted(steps.audit().collect(), key=str)


def test_a_late_change_numbers_only_its_day(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    table = ChangeTable(spark, tempfile.mkdtemp(prefix="ingest-"), "subscription", t.subscriptions)
    # Each key of this feed changes once, so a late change judges no other one again.
    single = t.change_feed.where("entity = 'subscription'").dropDuplicates(["cust_plan_id"])
    late = single.orderBy("changed_at").limit(1).collect()[0]
    rest = single.where(f"change_id != {late.change_id}")
    table.apply(rest.where("change_id % 2 = 0"))
    table.apply(rest)
    before = table.audit().count()
    table.apply(single)
    table.audit()
    days = table.trail.read("days", 1).where("version = 1").collect()
    assert [r.day for r in days] == [late.changed_at.date()]
    ids = sorted(r.customer_plan_audit_id for r in table.audit().collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) >= before
