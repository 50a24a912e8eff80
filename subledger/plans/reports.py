"""Pricing, catalog and report jobs over the stored tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults used by the standard reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import billing, churn, pricing, reports, views
from subledger.sources.interim import materialize
from subledger.sources.tables import Tables

STATEMENT_FROM = dt.date(2019, 3, 15)
STATEMENT_TO = dt.date(2019, 9, 15)


def plan_monthly_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charge of every plan from its price and billing cycle."""
    return pricing.plan_charges(Tables(spark, tables_dir).tariffs)


def order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount of every distinct device order at the device's current price."""
    t = Tables(spark, tables_dir)
    return pricing.priced_orders(t.device_orders, t.devices).select(
        "order_id", "customer_id", "asset_id", "order_date", "quantity", "amount")


def bill_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bill with its amount and yearly estimate, priced on read."""
    t = Tables(spark, tables_dir)
    return pricing.bill_amounts(t.bills, t.subscriptions, t.tariffs)


def provider_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.provider_plans(t.tariffs, t.providers)


def customer_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.customer_plans(t.subscriptions, t.subscribers, t.tariffs, t.providers)


def customer_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.customer_assets(t.device_orders, t.subscribers, t.devices)


def plan_catalog_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.plan_catalog_details(t.tariffs, t.wifi_terms, t.tv_terms, t.mobile_terms)


def bill_plan_lines(spark: SparkSession, tables_dir: str, from_date: dt.date = STATEMENT_FROM,
                    to_date: dt.date = STATEMENT_TO) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.statement_plan_lines(t.subscribers, t.subscriptions, t.tariffs, from_date, to_date)


def bill_order_lines(spark: SparkSession, tables_dir: str, from_date: dt.date = STATEMENT_FROM,
                     to_date: dt.date = STATEMENT_TO) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.statement_order_lines(t.subscribers, t.device_orders, t.devices, from_date, to_date)


def subscription_overlap_cases(spark: SparkSession, tables_dir: str,
                               from_date: dt.date = STATEMENT_FROM,
                               to_date: dt.date = STATEMENT_TO) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.overlap_cases(t.subscriptions, t.tariffs, from_date, to_date)


def provider_sales(spark: SparkSession, tables_dir: str, sp_id: int | None = None,
                   month: int | None = None, year: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.provider_sales(t.subscriptions, t.tariffs, sp_id, month, year)


def provider_registration_counts(spark: SparkSession, tables_dir: str,
                                 sp_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.provider_registration_counts(t.signups, t.providers, sp_id)


def distinct_registrants_per_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_registrants(Tables(spark, tables_dir).signups)


def _revenue(t: Tables, year: int | None = None) -> DataFrame:
    bills = t.bills if year is None else t.bills.where(F.col("year") == year)
    priced = pricing.priced_bills(bills, t.subscriptions, t.tariffs)
    return reports.provider_year_revenue(priced, t.subscriptions, t.tariffs, t.providers)


def leading_provider_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every billing year, the provider with the largest billed revenue."""
    t = Tables(spark, tables_dir)
    return reports.leading_provider_by_year(_revenue(t), t.providers)


def leading_provider_for_year(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """The leader of one year, always exactly one row."""
    t = Tables(spark, tables_dir)
    return reports.leading_provider_for_year(_revenue(t, year), t.providers, year)


def provider_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.provider_revenue_ranking(_revenue(Tables(spark, tables_dir)))


def _priced(t: Tables) -> DataFrame:
    return pricing.priced_bills(t.bills, t.subscriptions, t.tariffs)


def customer_yearly_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_yearly_billing(_priced(Tables(spark, tables_dir)))


def provider_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.provider_monthly_revenue(_priced(Tables(spark, tables_dir)))


def bill_subscription_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bill_subscription_conflicts(_priced(Tables(spark, tables_dir)), spark)


def provider_active_base(spark: SparkSession, tables_dir: str,
                         on: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.provider_active_base(t.subscriptions, t.tariffs, on)


def customer_yearly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.customer_yearly_orders(t.device_orders, t.devices)


def device_sales_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.device_sales_by_provider(t.device_orders, t.devices)


def large_order_customers(spark: SparkSession, tables_dir: str,
                          from_date: dt.date = dt.date(2019, 1, 1),
                          to_date: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.large_order_customers(t.device_orders, t.devices, from_date, to_date)


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.customer_summary(t.subscribers, t.subscriptions, t.signups, t.bills,
                                    t.device_orders, t.devices)


def provider_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that each provider has, gains and loses from month to month,
    and how many of the lost went to another provider."""
    t = Tables(spark, tables_dir)
    return churn.provider_churn(materialize(churn.provider_moves(t.subscriptions, t.tariffs), "provider-moves"))


def retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who first subscribed in a month, through all later months."""
    t = Tables(spark, tables_dir)
    return churn.retention_by_cohort(t.subscriptions, t.tariffs)
