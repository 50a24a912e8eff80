"""Stream jobs over the stored feed and order tables: each reads its table
as a file stream, processes all of it, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.session import new_run_dir
from subledger.sources.tables import Tables
from subledger.streaming.changes import ChangeStreamState, run_change_stream
from subledger.streaming.orders import run_order_revenue_stream


def _stream_path(tables: Tables, name: str) -> str:
    # A file stream needs a folder or a pattern; a one-character class
    # makes the single table file a pattern without widening it.
    path = tables.path(name)
    return path[:-1] + "[" + path[-1] + "]"


def change_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                  entities=("subscriber", "subscription")) -> ChangeStreamState:
    t = Tables(spark, tables_dir)
    root = state_dir or new_run_dir(spark, "change_stream")
    bases = {"subscriber": t.subscribers, "subscription": t.subscriptions}
    state = ChangeStreamState(spark, f"{root}/state", {e: bases[e] for e in entities})
    return run_change_stream(spark, _stream_path(t, "change_feed"), state, f"{root}/checkpoint")


def subscriber_change_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The subscriber table after the whole feed has streamed in."""
    return change_stream(spark, tables_dir, state_dir, ("subscriber",)).current("subscriber")


def change_feed_stream_audit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Audit rows of both entities produced by the change stream."""
    state = change_stream(spark, tables_dir, state_dir)
    parts = []
    for entity, key in (("subscriber", "customer_id"), ("subscription", "cust_plan_id")):
        parts.append(state.audit(entity).select(
            "change_id", F.lit(entity).alias("entity"), F.col(key).alias("entity_key"), "action", "action_date"))
    return parts[0].unionByName(parts[1])


def device_order_stream_revenue(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = run_order_revenue_stream(spark, _stream_path(t, "device_orders"), t.devices,
                                     state_dir or new_run_dir(spark, "device_order_stream"))
    return store.read("revenue").select("sp_id", "year", "month", "orders", "units", "revenue")
