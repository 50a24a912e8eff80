"""The change and order streams, fed in several files with restarts, end
where the batch jobs end."""

import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from subledger.plans import changes
from subledger.sources.tables import Tables
from subledger.streaming.changes import ChangeStreamState, run_change_stream
from subledger.streaming.orders import run_order_revenue_stream
from tests.oracle import diff, duck, sql_for


def split_into_files(df, order_col, parts, folder):
    """Write df as ``parts`` Parquet files, in ``order_col`` order, one at a time."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.where(F.col(order_col) <= edges[i + 1])
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:02d}")


@pytest.fixture(scope="module")
def feed_files(spark, data_root):
    folder = tempfile.mkdtemp(prefix="feed-")
    t = Tables(spark, f"{data_root}/sf0.01")
    split_into_files(t.change_feed, "change_id", 5, folder)
    return folder


def test_replayed_batch_is_not_applied_twice(spark, data_root, feed_files):
    t = Tables(spark, f"{data_root}/sf0.01")
    root = tempfile.mkdtemp(prefix="stream-")
    state = ChangeStreamState(spark, f"{root}/state", {"subscriber": t.subscribers})
    batch = spark.read.parquet(f"{feed_files}/part00")
    state(batch, 0)
    before = state.audit("subscriber").count()
    state(batch, 0)
    assert state.audit("subscriber").count() == before
    state(batch, 1)
    assert state.audit("subscriber").count() == before


def subscriber_update(row, change_id, changed_at, received_at, **image):
    """A made-up change to the subscriber of a feed row."""
    return row | {"change_id": change_id, "changed_at": changed_at, "received_at": received_at} | image


def test_late_changes_take_their_place_after_a_finished_run(spark, data_root):
    """An update 77 days late, an insert in a file after a finished run, and
    an older change in a later batch end where one run over all rows ends."""
    t = Tables(spark, f"{data_root}/sf0.001")
    schema = t.change_feed.schema
    base = t.change_feed.where("entity = 'subscriber' and trim(upper(action)) = 'U'")
    good = changes.parse_subscriber_changes(spark, f"{data_root}/sf0.001").where("valid and action = 'U'")
    row = base.join(good.select("change_id"), "change_id", "left_semi").select(schema.names).first().asDict()
    at = lambda month, day: type(row["changed_at"])(2024, month, day)
    late = [subscriber_update(row, 9_000_001, at(2, 1), at(2, 1)),
            subscriber_update(row, 9_000_002, at(3, 1), at(3, 1), action="D"),
            subscriber_update(row, 9_000_003, at(1, 15), at(4, 2), action="D"),
            subscriber_update(row, 9_000_004, at(2, 20), at(4, 3), action="I")]
    runs = {}
    for name, batches in {"steps": [late[:2], late[2:3], late[2:], []], "once": [late]}.items():
        folder, root = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="stream-")
        for rows in batches:
            if rows:
                spark.createDataFrame([Row(**r) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)
            state = ChangeStreamState(spark, f"{root}/state", {"subscriber": t.subscribers})
            run_change_stream(spark, folder, state, f"{root}/checkpoint")
        runs[name] = sorted(state.current("subscriber").collect()), sorted(state.audit("subscriber").collect())
    assert runs["steps"] == runs["once"]
    assert [r.change_id for r in runs["once"][1]] == [9_000_003, 9_000_004, 9_000_002]


def test_order_stream_counts_redelivered_orders_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    t = Tables(spark, tables)
    folder = tempfile.mkdtemp(prefix="orders-")
    split_into_files(t.device_orders, "order_id", 3, folder)
    # Redeliver a slice of the first file's orders in a later file.
    spark.read.parquet(f"{folder}/part00").limit(500).coalesce(1).write.parquet(f"{folder}/part09")
    root = tempfile.mkdtemp(prefix="ostream-")
    run_order_revenue_stream(spark, f"{folder}/part0[0-1]", t.devices, root, batch_bytes=1)
    store = run_order_revenue_stream(spark, f"{folder}/part*", t.devices, root, batch_bytes=1)
    got = store.read("revenue").select("sp_id", "year", "month", "orders", "units", "revenue")
    only_ours, only_sql, n, m = diff(got, duck(tables), sql_for("device_order_stream_revenue"))
    assert not only_ours and not only_sql, (n, m, only_ours, only_sql)


def test_order_stream_takes_small_files_together(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    folder, root = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="ostream-")
    split_into_files(t.device_orders, "order_id", 4, folder)
    assert run_order_revenue_stream(spark, f"{folder}/part*", t.devices, root).latest()[0] == 0


def test_change_stream_takes_small_files_together(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    folder, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    split_into_files(t.change_feed, "change_id", 4, folder)
    state = ChangeStreamState(spark, f"{root}/state", {"subscriber": t.subscribers, "subscription": t.subscriptions})
    run_change_stream(spark, f"{folder}/part*", state, f"{root}/checkpoint")
    assert [table.store.latest()[0] for table in state.tables.values()] == [0, 0]
