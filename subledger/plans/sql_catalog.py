"""The tables, views and pricing functions for SQL users.

``register(spark, tables_dir)`` makes every table and the three views
(provider_plans, customer_plans, customer_assets) queryable by name, and
defines monthly_charges(price, cycle) and services_included(has_wifi,
has_tv, has_mobile) as SQL functions with the same semantics as the
DataFrame expressions. SQL functions defined this way are inlined into
the plan, so they stay inside code generation like built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from subledger.functions.pricing import CYCLE_MONTHS, SERVICE_LABELS
from subledger.operators import views
from subledger.schema import TABLES
from subledger.sources.tables import Tables


def _monthly_charges_sql() -> str:
    branches = " ".join(f"WHEN '{name}' THEN round(price / {months}, 3)" for name, months in CYCLE_MONTHS.items())
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION monthly_charges(price DECIMAL(6,2), cycle STRING) "
            f"RETURNS DECIMAL(8,3) RETURN CAST(CASE upper(rtrim(cycle)) {branches} END AS DECIMAL(8,3))")


def _services_included_sql() -> str:
    parts = " || ".join(f"CASE WHEN {flag} THEN '{label}' ELSE '' END" for flag, label in SERVICE_LABELS)
    return ("CREATE OR REPLACE TEMPORARY FUNCTION services_included(has_wifi BOOLEAN, has_tv BOOLEAN, "
            f"has_mobile BOOLEAN) RETURNS STRING RETURN {parts}")


def register(spark: SparkSession, tables_dir: str) -> None:
    t = Tables(spark, tables_dir)
    for name in TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    views.provider_plans(t.tariffs, t.providers).createOrReplaceTempView("provider_plans")
    views.customer_plans(t.subscriptions, t.subscribers, t.tariffs, t.providers).createOrReplaceTempView(
        "customer_plans")
    views.customer_assets(t.device_orders, t.subscribers, t.devices).createOrReplaceTempView("customer_assets")
    spark.sql(_monthly_charges_sql())
    spark.sql(_services_included_sql())
