"""Plan charges, order amounts and bill amounts, all computed on read.

Amounts are never stored: a price change reprices past orders and bills,
which is the defined behaviour of the tables.

Bill pricing needs, for every bill, the subscription of its customer that is
active on the first day of the billed month and has the highest
cust_plan_id. Joining bills to subscriptions on customer_id and filtering by
date would pair every bill of a customer with every subscription of that
customer, which is quadratic for an account with very many of both. Instead
each subscription is expanded into the months whose first day it covers
(an integer month index, bounded by the billed months), reduced to one row
per customer and month with a map-side partial aggregate, and bills join
that on (customer_id, month index) with at most one match each.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.pricing import (first_month_index_on_or_after, last_month_index_on_or_before,
                                         month_index, monthly_charge, order_amount, services_included)
from subledger.schema import AMOUNT


def plan_charges(tariffs: DataFrame) -> DataFrame:
    """plan_id, price, cycle as stored and monthly_charges."""
    return tariffs.select("plan_id", "price", "cycle",
                          monthly_charge("price", "cycle").alias("monthly_charges"))


def distinct_orders(device_orders: DataFrame, *columns: str) -> DataFrame:
    """order_id and the named columns, one row per order_id. Redelivered
    copies are identical rows, so a distinct over the columns that the job
    needs removes them: a hash aggregate whose map-side step drops local
    copies before the shuffle, and no other column is read."""
    return device_orders.select("order_id", *columns).distinct()


def priced_orders(device_orders: DataFrame, devices: DataFrame, *more: str) -> DataFrame:
    """Distinct orders with the device's provider and the order amount.

    Columns of the order besides its ids, date and quantity are named in
    ``more``. Adds device_sp_id, device_known and amount to the order columns.
    """
    dev = devices.select("asset_id", F.col("price").alias("device_price"),
                         F.col("sp_id").alias("device_sp_id"), F.lit(True).alias("device_known"))
    known = F.coalesce(F.col("device_known"), F.lit(False))
    return (distinct_orders(device_orders, "customer_id", "asset_id", "order_date", "quantity", *more).join(dev, "asset_id", "left")
            .withColumn("device_known", known)
            .withColumn("amount", order_amount("quantity", "device_price", "device_known"))
            .drop("device_price"))


def subscription_plans(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Subscriptions whose plan is in tariffs, with plan_sp_id, price, cycle,
    the service flags and monthly_charges."""
    plans = tariffs.select("plan_id", F.col("sp_id").alias("plan_sp_id"), "price", "cycle",
                           "has_wifi", "has_tv", "has_mobile",
                           monthly_charge("price", "cycle").alias("monthly_charges"))
    return subscriptions.join(plans, "plan_id")


def billed_month_range(bills: DataFrame) -> tuple[int | None, int | None]:
    """First and last valid billed month index: two scalars from one aggregate."""
    row = (bills.select(month_index("year", "month").alias("m"))
           .agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first())
    return row["lo"], row["hi"]


def active_by_month(subscriptions: DataFrame, tariffs: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """One row per (customer_id, month_idx) with at least one active
    subscription: top_cust_plan_id, top_charge and top_sp_id of the active
    subscription with the highest cust_plan_id, and ``active`` the number of
    active subscriptions.

    A subscription is active in a month when start_date <= the month's
    first day <= end_date; NULL dates never match. Only months between
    ``first_month`` and ``last_month`` (indexes) are expanded.
    """
    s = subscription_plans(subscriptions, tariffs).where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull())
    lo = F.greatest(first_month_index_on_or_after("start_date"), F.lit(first_month))
    hi = F.least(last_month_index_on_or_before("end_date"), F.lit(last_month))
    # max_by keeps the value of the highest cust_plan_id even when it is
    # NULL, and its fixed-width buffers allow a hash aggregate with a
    # map-side partial step.
    return (s.where(lo <= hi)
            .select("customer_id", F.explode(F.sequence(lo, hi)).alias("month_idx"),
                    "cust_plan_id", "monthly_charges", "plan_sp_id")
            .groupBy("customer_id", "month_idx")
            .agg(F.max("cust_plan_id").alias("top_cust_plan_id"),
                 F.max_by("monthly_charges", "cust_plan_id").alias("top_charge"),
                 F.max_by("plan_sp_id", "cust_plan_id").alias("top_sp_id"),
                 F.count(F.lit(1)).alias("active")))


def priced_bills(bills: DataFrame, subscriptions: DataFrame, tariffs: DataFrame,
                 month_range: tuple | None = None) -> DataFrame:
    """Bills with total_amount, yearly_estimate, the provider credited
    (pricing_sp_id), the pricing cust_plan_id and the number of active
    subscriptions.

    total_amount is the monthly charge of the active subscription with the
    highest cust_plan_id, NULL when none is active or the month is outside
    1-12; several active subscriptions are not summed.
    """
    b = bills.withColumn("month_idx", month_index("year", "month"))
    lo, hi = month_range if month_range is not None else billed_month_range(bills)
    if lo is None:
        return (b.drop("month_idx")
                .withColumn("total_amount", F.lit(None).cast("decimal(8,3)"))
                .withColumn("yearly_estimate", F.lit(None).cast(AMOUNT))
                .withColumn("pricing_sp_id", F.lit(None).cast("bigint"))
                .withColumn("pricing_cust_plan_id", F.lit(None).cast("bigint"))
                .withColumn("active_subscriptions", F.lit(0).cast("bigint")))
    act = active_by_month(subscriptions, tariffs, lo, hi)
    return (b.join(act, ["customer_id", "month_idx"], "left")
            .withColumn("total_amount", F.col("top_charge"))
            .withColumn("yearly_estimate", (F.col("total_amount") * 12).cast(AMOUNT))
            .withColumn("pricing_sp_id", F.col("top_sp_id"))
            .withColumn("pricing_cust_plan_id", F.col("top_cust_plan_id"))
            .withColumn("active_subscriptions", F.coalesce(F.col("active"), F.lit(0)).cast("bigint"))
            .drop("top_charge", "top_sp_id", "top_cust_plan_id", "active", "month_idx"))


def bill_amounts(bills: DataFrame, subscriptions: DataFrame, tariffs: DataFrame,
                 month_range: tuple | None = None) -> DataFrame:
    return priced_bills(bills, subscriptions, tariffs, month_range).select(
        "transaction_id", "customer_id", "month", "year", "total_amount", "yearly_estimate")


def plan_services(tariffs: DataFrame) -> DataFrame:
    return tariffs.withColumn("services_included", services_included())
