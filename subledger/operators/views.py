"""Catalog and subscription views: joins of the stored tables, as lazy
DataFrames that Catalyst inlines into whatever reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from subledger.functions.pricing import services_included
from subledger.operators.pricing import distinct_orders


def provider_plans(tariffs: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per plan of a known provider, with its contacts and services."""
    return (tariffs.join(providers, "sp_id")
            .select("plan_id", "sp_id", "sp_name", "sp_email", "sp_contact", "plan_name",
                    "cycle", "price", services_included().alias("services_included")))


def customer_plans(subscriptions: DataFrame, subscribers: DataFrame, tariffs: DataFrame,
                   providers: DataFrame) -> DataFrame:
    """Every subscription with known customer, plan and provider; dates play
    no part, so expired subscriptions are included."""
    plans = (tariffs.select("plan_id", "sp_id", "plan_name", "price")
             .join(providers.select("sp_id", "sp_name"), "sp_id"))
    people = subscribers.select("customer_id", "customer_fname", "customer_lname", "email")
    return (subscriptions.join(plans, "plan_id").join(people, "customer_id")
            .select("cust_plan_id", "customer_id", "customer_fname", "customer_lname", "email",
                    "sp_name", "plan_id", "plan_name", "price", "start_date", "end_date"))


def customer_assets(device_orders: DataFrame, subscribers: DataFrame, devices: DataFrame) -> DataFrame:
    """Every distinct order of a known customer for a known device."""
    people = subscribers.select("customer_id", "customer_fname", "customer_lname")
    return (distinct_orders(device_orders, "customer_id", "asset_id")
            .join(devices.select("asset_id", "asset_name"), "asset_id")
            .join(people, "customer_id")
            .select("order_id", "customer_id", "customer_fname", "customer_lname", "asset_name"))


def plan_catalog_details(tariffs: DataFrame, wifi_terms: DataFrame, tv_terms: DataFrame,
                         mobile_terms: DataFrame) -> DataFrame:
    """Every plan with its wifi, TV and mobile terms side by side; NULL where
    a plan has no detail row, whatever its flags."""
    return (tariffs.select("plan_id", "sp_id", "price", "cycle")
            .join(wifi_terms.withColumnRenamed("wplan_id", "plan_id"), "plan_id", "left")
            .join(tv_terms.withColumnRenamed("tplan_id", "plan_id"), "plan_id", "left")
            .join(mobile_terms.withColumnRenamed("mplan_id", "plan_id"), "plan_id", "left")
            .select("plan_id", "sp_id", "price", "cycle", "usage", "speed", "extra_charge",
                    "tname", "tv_services", "data_speed", "calling", "sms"))
