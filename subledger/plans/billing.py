"""Bill issuing and consolidated statements, written as committed versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import billing, feed
from subledger.operators.adjustments import bill_adjustments as adjustments
from subledger.operators.numbering import assign_identity
from subledger.session import new_run_dir
from subledger.sources.interim import materialize
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables

STATEMENT_FROM = dt.date(2019, 3, 15)
STATEMENT_TO = dt.date(2019, 9, 15)
CATCH_UP_MONTH = dt.date(2024, 12, 1)


def issue_first_bills(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Issue the first bill of every subscription that has none yet.

    Each run is one committed version of ``store_dir``: the bills it issued
    and the subscriptions they are for. Later runs bill only subscriptions
    that no committed run has billed and go on from the highest transaction
    id, so a run without new subscriptions appends nothing. Returns all
    bills issued so far."""
    t = Tables(spark, tables_dir)
    store = SnapshotStore(spark, store_dir)
    open_ = t.subscriptions.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
    highest = [t.bills.agg(F.max("transaction_id")).first()[0] or 499999]
    if store.latest() is not None:
        open_ = open_.join(store.read_all("billed"), "cust_plan_id", "left_anti")
        if open_.isEmpty():
            return store.read_all("issued")
        highest.append(store.read_all("issued").agg(F.max("transaction_id")).first()[0] or 0)
    start = max(highest) + 1
    issued = billing.billing_run(open_, t.subscriptions, t.tariffs, start)
    store.commit({"issued": issued, "billed": open_.select("cust_plan_id").distinct()}, meta={"issued_from": int(start)})
    return store.read_all("issued")


def bills_with_issued(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """The bills table after appends: stored bills plus issued versions."""
    t = Tables(spark, tables_dir)
    store = SnapshotStore(spark, store_dir)
    bills = t.bills
    issued = store.read_all("issued")
    if issued is not None:
        bills = bills.unionByName(issued.select(*bills.columns))
    return bills


def monthly_billing_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return issue_first_bills(spark, tables_dir, store_dir or new_run_dir(spark, "monthly_billing_run"))


def billing_catch_up(spark: SparkSession, tables_dir: str, last_month: dt.date = CATCH_UP_MONTH,
                     store_dir: str | None = None) -> DataFrame:
    """Issue the bills that are missing up to ``last_month``: one for every
    month in which a customer had an active subscription but got no bill.

    The new bills are appended as one committed version of ``store_dir`` and
    returned. Bills that earlier runs appended there count as issued, so a run
    with nothing to catch up on appends and returns none. Transaction ids go on
    after the highest one, by year, month and customer."""
    t = Tables(spark, tables_dir)
    store = SnapshotStore(spark, store_dir or new_run_dir(spark, "billing_catch_up"))
    bills = t.bills.select("transaction_id", "customer_id", "month", "year")
    if store.latest() is not None:
        bills = bills.unionByName(store.read_all("issued").select(*bills.columns))
    missing = materialize(billing.missing_bills(bills, t.subscriptions, t.tariffs, last_month), "missing-bills")
    start = (bills.agg(F.max("transaction_id")).first()[0] or 499999) + 1
    issued = assign_identity(missing, ["year", "month", "customer_id"], "transaction_id", start).select(
        "transaction_id", *missing.columns)
    if missing.isEmpty():
        return issued
    return store.read("issued", store.commit({"issued": issued}, meta={"issued_from": int(start)}))


def bill_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills whose amount changes once the subscription changes of the feed
    are applied, with the difference to charge or credit."""
    t = Tables(spark, tables_dir)
    changes = feed.subscription_changes(t.change_feed).where("valid")
    return adjustments(t.bills, t.subscriptions, t.tariffs, changes)


def consolidated_billing(spark: SparkSession, tables_dir: str, from_date: dt.date = STATEMENT_FROM,
                         to_date: dt.date = STATEMENT_TO, store_dir: str | None = None) -> DataFrame:
    """Statements of every customer for one period: plan lines, order lines
    and totals are written in one version; the totals are computed from
    the written lines."""
    t = Tables(spark, tables_dir)
    customers = t.subscribers.select("customer_id")
    store = SnapshotStore(spark, store_dir or new_run_dir(spark, "consolidated_billing"))
    version = store.commit({
        "plan_lines": billing.statement_plan_lines(customers, t.subscriptions, t.tariffs, from_date, to_date),
        "order_lines": billing.statement_order_lines(customers, t.device_orders, t.devices, from_date, to_date),
        "totals": lambda written: billing.statement_totals(
            customers, written("plan_lines"), written("order_lines"), from_date, to_date),
    })
    return store.read("totals", version)


def statement_for_requests(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Statements for requests of a customer and a period of its own: plan
    lines, order lines and totals are written in one version."""
    t = Tables(spark, tables_dir)
    requests = t.statement_requests.distinct()
    store = SnapshotStore(spark, store_dir or new_run_dir(spark, "statement_for_requests"))
    version = store.commit({
        "plan_lines": billing.requested_plan_lines(requests, t.subscriptions, t.tariffs),
        "order_lines": billing.requested_order_lines(requests, t.device_orders, t.devices),
        "totals": lambda written: billing.requested_totals(requests, written("plan_lines"), written("order_lines")),
    })
    return store.read("totals", version)
