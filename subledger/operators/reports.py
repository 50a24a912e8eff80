"""Provider and customer reports. Every report answers for all keys in one
job; what used to be a per-call parameter is an optional filter.

Aggregations are written before joins wherever the join would only fan rows
out (Catalyst does not push aggregates through joins), so that shuffles
carry partial aggregates instead of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.operators.pricing import priced_orders, subscription_plans
from subledger.schema import AMOUNT


def provider_year_revenue(priced: DataFrame, subscriptions: DataFrame, tariffs: DataFrame,
                          providers: DataFrame) -> DataFrame:
    """Billed revenue per (sp_id, year), with each bill credited per subscription.

    Every bill of a year is paired with every subscription its customer holds
    to one of the provider's plans, whatever the dates, so a bill counts once
    per such subscription (revenue can exceed what was billed). The pairs are
    never built: per customer and year the bill amounts are summed, per
    customer and provider the subscriptions are counted, and the two small
    aggregates are multiplied. NULL amounts are skipped; a provider and year
    whose pairs all have NULL amounts get NULL revenue.
    """
    billed = (priced.groupBy("customer_id", "year")
              .agg(F.sum("total_amount").alias("billed")))
    held = (subscriptions.where(F.col("customer_id").isNotNull()).select("customer_id", "plan_id")
            .join(tariffs.select("plan_id", "sp_id"), "plan_id")
            .join(providers.select("sp_id"), "sp_id")
            .groupBy("customer_id", "sp_id").agg(F.count(F.lit(1)).alias("held")))
    return (billed.join(held, "customer_id")
            .groupBy("sp_id", "year")
            .agg(F.sum(F.col("billed") * F.col("held")).cast(AMOUNT).alias("total_revenue")))


def _leader_key(revenue: DataFrame):
    # Largest revenue first, NULL revenue last, ties to the lowest sp_id.
    return F.struct(F.col("total_revenue").isNotNull().alias("priced"), F.col("total_revenue"),
                    (-F.col("sp_id")).alias("neg_sp_id"), F.col("sp_id"), F.col("year"))


def _leader_columns():
    return [
        F.col("best.sp_id").alias("service_provider_id"), F.col("sp_name").alias("service_provider_name"),
        F.col("sp_email").alias("service_provider_email"),
        F.col("sp_contact").alias("service_provider_contact"),
        F.col("best.year").alias("billing_year"), F.col("best.total_revenue").alias("total_revenue")]


def leading_provider_by_year(revenue: DataFrame, providers: DataFrame) -> DataFrame:
    """For every year with a pair, the provider with the largest revenue."""
    best = revenue.groupBy("year").agg(F.max(_leader_key(revenue)).alias("best"))
    return (best.join(providers, best["best.sp_id"] == providers["sp_id"], "left")
            .select(*_leader_columns()))


def leading_provider_for_year(revenue: DataFrame, providers: DataFrame, year: int) -> DataFrame:
    """Exactly one row: the leader of ``year``, or all NULL when the year has
    no pair."""
    best = revenue.where(F.col("year") == year).agg(F.max(_leader_key(revenue)).alias("best"))
    return (best.join(providers, best["best.sp_id"] == providers["sp_id"], "left")
            .select(*_leader_columns()))


def provider_revenue_ranking(revenue: DataFrame) -> DataFrame:
    """Every provider and year with a rank: 1 + providers of that year with a
    larger revenue; NULL revenue gets a NULL rank. A year holds at most one
    row per provider, so each window partition is catalog-sized."""
    w = Window.partitionBy("year").orderBy(F.col("total_revenue").desc_nulls_last())
    return revenue.select(
        "sp_id", "year", "total_revenue",
        F.when(F.col("total_revenue").isNotNull(), F.rank().over(w)).cast("int").alias("revenue_rank"))


def provider_sales(subscriptions: DataFrame, tariffs: DataFrame, sp_id: int | None = None,
                   month: int | None = None, year: int | None = None) -> DataFrame:
    """Full cycle price of the subscriptions starting in each month, per
    provider; NULL prices are skipped."""
    s = subscriptions.where(F.col("start_date").isNotNull())
    if year is not None and month is not None:
        first = dt.date(year, month, 1)
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        s = s.where((F.col("start_date") >= F.lit(first)) & (F.col("start_date") < F.lit(nxt)))
    elif year is not None:
        s = s.where(F.col("start_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    plans = tariffs.select("plan_id", "sp_id", "price")
    if sp_id is not None:
        plans = plans.where(F.col("sp_id") == sp_id)
    out = (s.select("plan_id", "start_date").join(plans, "plan_id")
           .groupBy("sp_id", F.month("start_date").alias("month"), F.year("start_date").alias("year"))
           .agg(F.sum("price").cast("decimal(18,2)").alias("sales")))
    if month is not None and year is None:
        out = out.where(F.col("month") == month)
    return out


def provider_registration_counts(signups: DataFrame, providers: DataFrame,
                                 sp_id: int | None = None) -> DataFrame:
    """Registration rows per known provider (a customer registered twice
    counts twice)."""
    s = signups if sp_id is None else signups.where(F.col("sp_id") == sp_id)
    counts = s.groupBy("sp_id").agg(F.count(F.lit(1)).alias("total_customers"))
    return counts.join(providers.select("sp_id", "sp_name"), "sp_id").select(
        "sp_id", "sp_name", "total_customers")


def distinct_registrants(signups: DataFrame) -> DataFrame:
    """Registration rows and exact distinct customers per provider.

    Deduplicating (sp_id, customer_id) first keeps a provider holding most
    sign-ups from funnelling them through a single task."""
    pairs = signups.groupBy("sp_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("sp_id").agg(F.sum("n").cast("bigint").alias("registrations"),
                                      F.count(F.lit(1)).alias("customers"))


def customer_yearly_billing(priced: DataFrame) -> DataFrame:
    return priced.groupBy("customer_id", "year").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum("total_amount").cast(AMOUNT).alias("billed_total"),
        F.count_if(F.col("total_amount").isNull()).alias("unpriced_bills"))


def provider_monthly_revenue(priced: DataFrame) -> DataFrame:
    """Each priced bill credited once, to the provider of the plan that
    priced it."""
    return (priced.where(F.col("pricing_sp_id").isNotNull())
            .groupBy(F.col("pricing_sp_id").alias("sp_id"), "year", "month")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_amount").cast(AMOUNT).alias("revenue")))


def bill_subscription_conflicts(priced: DataFrame, spark) -> DataFrame:
    """Bills classed by how many subscriptions are active on the billed
    month's first day: none, one or several."""
    cls = (F.when(F.col("active_subscriptions") == 0, "none")
           .when(F.col("active_subscriptions") == 1, "one").otherwise("several"))
    counts = priced.groupBy(cls.alias("active_class")).agg(F.count(F.lit(1)).alias("bills"))
    classes = spark.createDataFrame([("none",), ("one",), ("several",)], "active_class string")
    return (F.broadcast(classes).join(counts, "active_class", "left")
            .select("active_class", F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills")))


def provider_active_base(subscriptions: DataFrame, tariffs: DataFrame, on: dt.date) -> DataFrame:
    """Subscriptions active on ``on`` per plan provider with their monthly
    charges."""
    active = subscription_plans(
        subscriptions.where((F.col("start_date") <= F.lit(on)) & (F.col("end_date") >= F.lit(on))), tariffs)
    return active.groupBy(F.col("plan_sp_id").alias("sp_id")).agg(
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("monthly_charges").cast(AMOUNT).alias("monthly_total"))


def customer_yearly_orders(device_orders: DataFrame, devices: DataFrame) -> DataFrame:
    return (priced_orders(device_orders, devices)
            .groupBy("customer_id", F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("amount").cast(AMOUNT).alias("order_total")))


def device_sales_by_provider(device_orders: DataFrame, devices: DataFrame) -> DataFrame:
    return (priced_orders(device_orders, devices).where(F.col("device_known"))
            .groupBy("asset_id", F.year("order_date").alias("year"), F.col("device_sp_id").alias("sp_id"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("amount").cast(AMOUNT).alias("revenue"))
            .select("asset_id", "year", "sp_id", "orders", "units", "revenue"))


def large_order_customers(device_orders: DataFrame, devices: DataFrame, from_date: dt.date,
                          to_date: dt.date, threshold: int = 100000) -> DataFrame:
    """Customers whose orders dated in the period reach ``threshold``."""
    orders = device_orders.where(F.col("order_date").between(F.lit(from_date), F.lit(to_date)))
    return (priced_orders(orders, devices).groupBy("customer_id")
            .agg(F.sum("amount").cast(AMOUNT).alias("order_total"))
            .where(F.col("order_total") >= threshold))


def customer_summary(subscribers: DataFrame, subscriptions: DataFrame, signups: DataFrame,
                     bills: DataFrame, device_orders: DataFrame, devices: DataFrame) -> DataFrame:
    """One profile row per subscriber. The child tables are reduced to
    tagged (customer_id, counts, amount) rows, unioned and aggregated once
    by customer_id with a map-side partial step, then joined to the
    subscriber keys: one shuffle of child rows and one join."""
    zero, one = F.lit(0), F.lit(1)
    no_amount = F.lit(None).cast(AMOUNT)

    def tagged(df, slot, amount=no_amount):
        flags = [one if i == slot else zero for i in range(4)]
        return df.select("customer_id", *[f.alias(f"n{i}") for i, f in enumerate(flags)], amount.alias("amount"))

    orders = priced_orders(device_orders, devices)
    rows = (tagged(subscriptions, 0).unionByName(tagged(signups, 1)).unionByName(tagged(bills, 2))
            .unionByName(tagged(orders, 3, F.col("amount"))))
    counts = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(4)], F.sum("amount").alias("order_total"))
    names = ("subscriptions", "registrations", "bills", "orders")
    return (subscribers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id",
                    *[F.coalesce(f"n{i}", zero).cast("bigint").alias(n) for i, n in enumerate(names)],
                    F.coalesce("order_total", zero).cast(AMOUNT).alias("order_total")))
