"""Change-feed jobs: typed parsing, type violations, point-in-time state,
batch ingestion with audit trails, and delete checks.

Ingestion goes through the same change tables as the stream, so a later run
on the same store consumes only new changes and gives late ones their place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.clock import wall_clock

from subledger.operators import feed
from subledger.operators.integrity import check_delete
from subledger.operators.joins import broadcast_if_small
from subledger.operators.replay import replay
from subledger.schema import SUBSCRIBERS
from subledger.session import new_run_dir
from subledger.sources.change_table import ChangeTable
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables

SUBSCRIBER_IMAGE = list(feed.SUBSCRIBER_IMAGE)
SUBSCRIPTION_IMAGE = list(feed.SUBSCRIPTION_IMAGE)


def parse_subscriber_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.subscriber_changes(Tables(spark, tables_dir).change_feed).select(
        "change_id", "action", "customer_id", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"),
        *SUBSCRIBER_IMAGE, "valid")


def parse_subscription_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.subscription_changes(Tables(spark, tables_dir).change_feed).select(
        "change_id", "action", "cust_plan_id", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"),
        *SUBSCRIPTION_IMAGE, "valid")


def feed_type_violations(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Payload values that do not convert or are too long; the failing
    change rows are quarantined with their reasons."""
    t = Tables(spark, tables_dir)
    violations = feed.type_violations(t.change_feed)
    quarantine = (violations.groupBy("change_id", "entity")
                  .agg(F.sort_array(F.collect_set("field")).alias("reasons")))
    failing = (feed.distinct_changes(t.change_feed).join(quarantine, ["change_id", "entity"], "left_semi")
               .join(quarantine, ["change_id", "entity"]))
    store = SnapshotStore(spark, store_dir or new_run_dir(spark, "feed_type_violations"))
    version = store.commit({"violations": violations, "quarantine": failing})
    return store.read("violations", version)


def late_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_change_summary(Tables(spark, tables_dir).change_feed)


def subscriber_state_as_of(spark: SparkSession, tables_dir: str,
                           instant: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The subscriber table as it stood at ``instant``: every valid change
    that happened before it, whenever it was received."""
    t = Tables(spark, tables_dir)
    changes = feed.subscriber_changes(t.change_feed.where(F.col("changed_at") < wall_clock(instant)))
    snapshot, _ = replay(t.subscribers, changes.where("valid"), "customer_id", SUBSCRIBER_IMAGE)
    return snapshot.select(*SUBSCRIBERS.names)


def ingest_subscribers(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> ChangeTable:
    t = Tables(spark, tables_dir)
    table = ChangeTable(spark, store_dir or new_run_dir(spark, "subscriber_ingest"), "subscriber", t.subscribers)
    table.apply(t.change_feed)
    return table


def ingest_subscriptions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> ChangeTable:
    t = Tables(spark, tables_dir)
    table = ChangeTable(spark, store_dir or new_run_dir(spark, "subscription_ingest"), "subscription", t.subscriptions)
    table.apply(t.change_feed)
    return table


def subscriber_change_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the subscriber change feed and return the new snapshot."""
    return ingest_subscribers(spark, tables_dir, store_dir).current()


def subscription_change_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the subscription change feed and return the new snapshot."""
    return ingest_subscriptions(spark, tables_dir, store_dir).current()


def subscriber_audit_trail(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Audit rows of all subscriber changes applied so far."""
    return ingest_subscribers(spark, tables_dir, store_dir).audit().drop("change_id")


def subscription_audit_trail(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Audit rows of all subscription changes applied so far."""
    return ingest_subscriptions(spark, tables_dir, store_dir).audit().drop("change_id")


# Tables that refer to a subscriber; nothing cascades on delete.
CHILD_TABLES = ("signups", "subscriptions", "device_orders", "bills")


def check_deletable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every subscriber delete request in the feed, the child tables
    that still hold rows of that customer (and how many)."""
    t = Tables(spark, tables_dir)
    requests = (t.change_feed.where((F.col("entity") == "subscriber") & (feed.normalized_action() == "D"))
                .select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    # Delete requests are few next to the child tables: counted, and
    # broadcast when they fit, so the children are scanned, not shuffled.
    requests = broadcast_if_small(requests, requests.count(), 16)
    return check_delete(requests, "customer_id", {name: getattr(t, name) for name in CHILD_TABLES})
