"""Integrity, data-quality, identity, coverage and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators import integrity, quality, sketches
from subledger.operators.identity import identity_clusters
from subledger.operators.pricing import priced_bills
from subledger.operators.spans import coverage_spans
from subledger.session import new_run_dir
from subledger.sources.store import SnapshotStore
from subledger.sources.tables import Tables


def integrity_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write and return the violation report of all subscription tables."""
    t = Tables(spark, tables_dir)
    report = integrity.integrity_report({name: getattr(t, name) for name in integrity.REPORT_TABLES})
    store = SnapshotStore(spark, store_dir or new_run_dir(spark, "integrity_report"))
    version = store.commit({"violations": report})
    return store.read("violations", version)


def strict_write(spark: SparkSession, tables_dir: str, target_dir: str) -> None:
    """Copy the tables to ``target_dir`` only when the integrity report is
    empty; otherwise raise IntegrityError and write nothing."""
    t = Tables(spark, tables_dir)
    report = integrity.integrity_report({name: getattr(t, name) for name in integrity.REPORT_TABLES})
    integrity.require_clean(report)
    store = SnapshotStore(spark, target_dir)
    store.commit({name: getattr(t, name) for name in integrity.REPORT_TABLES})


def plan_detail_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.plan_detail_mismatches(t.tariffs, t.wifi_terms, t.tv_terms, t.mobile_terms)


def repeated_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_registrations(Tables(spark, tables_dir).signups)


def repeated_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_bills(Tables(spark, tables_dir).bills)


def redelivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_orders(Tables(spark, tables_dir).device_orders)


def long_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.long_emails(Tables(spark, tables_dir).subscribers)


def unsubscribed_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unsubscribed_registrations(t.signups, t.subscriptions, t.tariffs)


def subscriber_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_clusters(Tables(spark, tables_dir).subscribers)


def subscription_coverage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_spans(Tables(spark, tables_dir).subscriptions)


def approx_distinct_registrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_registrants(Tables(spark, tables_dir).signups)


def approx_bill_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sketches.approx_amount_quantiles(priced_bills(t.bills, t.subscriptions, t.tariffs))


def approx_top_device_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.top_device_buyers(Tables(spark, tables_dir).device_orders)
