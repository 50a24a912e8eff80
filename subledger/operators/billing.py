"""Consolidated statements and bill issuing.

A statement covers one period for every customer at once. Its plan lines are
the customer's subscriptions overlapping the period, clipped to it; its
order lines the device orders dated in it; its total the order amounts plus
each plan line's monthly charge times the month boundaries it crosses. The
period bounds are literals, so the date predicates reach the Parquet scans
of subscriptions and device orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.pricing import month_boundaries, month_index, services_included
from subledger.operators.joins import broadcast_if_small
from subledger.operators.numbering import assign_identity
from subledger.operators.pricing import active_by_month, priced_bills, priced_orders, subscription_plans
from subledger.schema import AMOUNT


def _period(from_date: dt.date, to_date: dt.date):
    return F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date")


def statement_plan_lines(customers: DataFrame, subscriptions: DataFrame, tariffs: DataFrame,
                         from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Subscriptions with start_date <= to_date and end_date >= from_date
    (NULL never matches), clipped to the period. The overlap test is the
    union of the four cases (inside, covering, starting before, ending
    after) in one predicate. Lines equal in every column appear once."""
    overlapping = subscriptions.where(
        (F.col("start_date") <= F.lit(to_date)) & (F.col("end_date") >= F.lit(from_date)))
    lines = subscription_plans(overlapping, tariffs).join(
        customers.select("customer_id"), "customer_id", "left_semi")
    return lines.select(
        "customer_id", *_period(from_date, to_date), F.col("plan_sp_id").alias("sp_id"),
        F.greatest("start_date", F.lit(from_date)).alias("start_date"),
        F.least("end_date", F.lit(to_date)).alias("end_date"),
        F.col("price").alias("plan_price"), F.col("cycle").alias("plan_cycle"),
        services_included().alias("services_included"), "monthly_charges").distinct()


def statement_order_lines(customers: DataFrame, device_orders: DataFrame, devices: DataFrame,
                          from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Distinct orders of the customers dated within the period, ends included."""
    dated = device_orders.where(F.col("order_date").between(F.lit(from_date), F.lit(to_date)))
    return (priced_orders(dated, devices, "order_desc").join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", *_period(from_date, to_date), "order_id", "asset_id",
                    "order_desc", "order_date", "quantity", "amount"))


def statement_totals(customers: DataFrame, plan_lines: DataFrame, order_lines: DataFrame,
                     from_date: dt.date, to_date: dt.date) -> DataFrame:
    """One row per customer: order amounts plus plan charges times month
    boundaries crossed; NULLs are skipped and a missing side counts 0."""
    plans = plan_lines.groupBy("customer_id").agg(
        F.sum(F.col("monthly_charges") * month_boundaries("start_date", "end_date")).alias("plan_part"))
    orders = order_lines.groupBy("customer_id").agg(F.sum("amount").alias("order_part"))
    return (customers.select("customer_id").join(plans, "customer_id", "left")
            .join(orders, "customer_id", "left")
            .select("customer_id", *_period(from_date, to_date),
                    (F.coalesce("plan_part", F.lit(0)) + F.coalesce("order_part", F.lit(0)))
                    .cast(AMOUNT).alias("total_charges")))


REQUEST = ("request_id", "customer_id", "from_date", "to_date")
BUCKET_DAYS = 92


def _bucket(day: str) -> Column:
    return F.floor(F.unix_date(F.col(day)) / BUCKET_DAYS).alias("bucket")


def _buckets(start: str, end: str) -> Column:
    """Every time bucket from ``start`` to ``end``; none if they are inverted."""
    days = F.when(F.col(start) <= F.col(end), F.sequence(_bucket(start), _bucket(end)))
    return F.explode(days).alias("bucket")


def _of_requesting_customers(rows: DataFrame, requests: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of customers with requests that meet the time between the first
    and the last day that the customer asks for."""
    asked = requests.groupBy("customer_id").agg(F.min(F.least("from_date", "to_date")).alias("__first"),
                                                F.max(F.greatest("from_date", "to_date")).alias("__last"))
    asked = broadcast_if_small(asked, asked.count(), 24)
    return rows.join(asked, "customer_id").where(
        (F.col(start) <= F.col("__last")) & (F.col(end) >= F.col("__first"))).drop("__first", "__last")


def requested_plan_lines(requests: DataFrame, subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Plan lines as in ``statement_plan_lines``, for distinct requests that
    each name a customer and a period. A customer may ask for several periods.

    Requests and subscriptions meet in time buckets, so a customer with very
    many of both is spread over tasks. The one that begins later lies in a
    single bucket, the other one in all buckets that it covers, and so each
    pair meets once: either the subscription begins after the period does, or
    it is running when the period begins.

    Subscriptions alike in their terms may be clipped to the same line. Which
    of them gives it is told by the end of an earlier one, noted before the
    join, so the lines, far more than the subscriptions, are not shuffled to
    drop repeated ones. There is one row for each pair of dates at most, which
    bounds the rows that a window sorts."""
    plans = subscription_plans(_of_requesting_customers(
        subscriptions.select("customer_id", "plan_id", "start_date", "end_date"), requests, "start_date", "end_date"), tariffs)
    alike = ["customer_id", "plan_sp_id", "price", "cycle", "has_wifi", "has_tv", "has_mobile", "monthly_charges"]
    on = ["customer_id", "bucket"]
    # Of those with one start, the first to outlast the period.
    starting = plans.select(*alike, "start_date", "end_date").distinct().withColumn(
        "__earlier", F.lag("end_date").over(Window.partitionBy(*alike, "start_date").orderBy("end_date")))
    begins = (requests.select("*", _buckets("from_date", "to_date")).join(starting.select("*", _bucket("start_date")), on)
              .where("from_date < start_date AND start_date <= to_date AND end_date >= from_date")
              .where("end_date < to_date OR __earlier IS NULL OR __earlier < to_date"))
    # Of those with one end, the longest; of those that span the period, the first to start.
    before = Window.partitionBy(*alike).orderBy("start_date", F.desc("end_date")).rowsBetween(Window.unboundedPreceding, -1)
    running = plans.groupBy(*alike, "end_date").agg(F.min("start_date").alias("start_date")).withColumn(
        "__earlier", F.max("end_date").over(before))
    runs = (requests.select("*", _bucket("from_date")).join(running.select("*", _buckets("start_date", "end_date")), on)
            .where("start_date <= from_date AND from_date <= end_date AND start_date <= to_date")
            .where("end_date < to_date OR __earlier IS NULL OR __earlier < greatest(from_date, to_date)"))
    return begins.unionByName(runs).select(
        *REQUEST, F.col("plan_sp_id").alias("sp_id"), F.greatest("start_date", "from_date").alias("start_date"),
        F.least("end_date", "to_date").alias("end_date"), F.col("price").alias("plan_price"),
        F.col("cycle").alias("plan_cycle"), "has_wifi", "has_tv", "has_mobile", "monthly_charges")


def requested_order_lines(requests: DataFrame, device_orders: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct orders of each request's customer dated within its period,
    matched by customer and time bucket."""
    orders = priced_orders(_of_requesting_customers(device_orders, requests, "order_date", "order_date"), devices)
    return (requests.select("*", _buckets("from_date", "to_date")).join(orders.withColumn("bucket", _bucket("order_date")), ["customer_id", "bucket"])
            .where("order_date BETWEEN from_date AND to_date")
            .select(*REQUEST, "order_id", "asset_id", "order_date", "quantity", "amount"))


def requested_totals(requests: DataFrame, plan_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per request with the number and charges of its lines; NULL
    charges are skipped, and a request without lines has 0."""
    charge = F.col("monthly_charges") * month_boundaries("start_date", "end_date")
    plans = plan_lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("plan_lines"), F.sum(charge).alias("plan_charges"))
    orders = order_lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("order_lines"), F.sum("amount").alias("order_charges"))
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(AMOUNT)
    count = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return (requests.join(plans, "request_id", "left").join(orders, "request_id", "left")
            .select(*REQUEST, count("plan_lines").alias("plan_lines"), amount("plan_charges").alias("plan_charges"),
                    count("order_lines").alias("order_lines"), amount("order_charges").alias("order_charges"))
            .withColumn("total_charges", (F.col("plan_charges") + F.col("order_charges")).cast(AMOUNT)))


def overlap_cases(subscriptions: DataFrame, tariffs: DataFrame, from_date: dt.date,
                  to_date: dt.date) -> DataFrame:
    """Subscriptions counted in each of the four overlap cases of a period
    (one subscription may meet several)."""
    f, t = F.lit(from_date), F.lit(to_date)
    s, e = F.col("start_date"), F.col("end_date")
    cases = {
        1: (f <= s) & (s <= t) & (f <= e) & (e <= t),
        2: (s <= f) & (f <= e) & (s <= t) & (t <= e),
        3: (s <= f) & (f <= e) & (f <= e) & (e <= t),
        4: (f <= s) & (s <= t) & (s <= t) & (t <= e),
    }
    subs = (subscriptions.where(F.col("customer_id").isNotNull() & s.isNotNull() & e.isNotNull())
            .join(tariffs.select("plan_id"), "plan_id", "left_semi"))
    counts = subs.agg(*[F.count_if(cond).alias(f"c{n}") for n, cond in cases.items()])
    stack = ", ".join(f"{n}, c{n}" for n in cases)
    return counts.selectExpr(f"stack(4, {stack}) as (case_no, subscriptions)").select(
        F.col("case_no").cast("int"), F.col("subscriptions").cast("bigint"))


def first_bills(subscriptions: DataFrame, next_transaction_id: int) -> DataFrame:
    """One new bill per subscription with a customer and a start date, for
    the month after it starts (December rolls into January); repeats are
    kept. transaction_id is consecutive in cust_plan_id order."""
    nxt = F.add_months("start_date", 1)
    new = (subscriptions.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
           .select("cust_plan_id", "customer_id", F.month(nxt).alias("month"), F.year(nxt).alias("year")))
    return assign_identity(new, ["cust_plan_id"], "transaction_id", next_transaction_id).select(
        "transaction_id", "customer_id", "month", "year")


def billing_run(unbilled: DataFrame, subscriptions: DataFrame, tariffs: DataFrame, next_transaction_id: int) -> DataFrame:
    """First bills of the ``unbilled`` subscriptions, priced from the
    customer's active plan among all ``subscriptions``."""
    issued = first_bills(unbilled, next_transaction_id)
    return priced_bills(issued, subscriptions, tariffs).select(
        "transaction_id", "customer_id", "month", "year", "total_amount", "yearly_estimate")


def missing_bills(bills: DataFrame, subscriptions: DataFrame, tariffs: DataFrame, last_month: dt.date) -> DataFrame:
    """customer_id, month, year and amounts of every month up to
    ``last_month`` in which a customer had an active subscription but no bill.

    Subscriptions are reduced to the months that they cover, one row for each
    customer and month whatever their number, and the billed months are taken
    away. Both sides are spread by customer and month, so an account with very
    many subscriptions takes as many tasks as it has months."""
    covered = active_by_month(subscriptions, tariffs, 0, last_month.year * 12 + last_month.month - 1)
    billed = bills.select("customer_id", month_index("year", "month").alias("month_idx")).where("month_idx is not null").distinct()
    return covered.join(billed, ["customer_id", "month_idx"], "left_anti").select(
        "customer_id", (F.col("month_idx") % 12 + 1).cast("int").alias("month"),
        F.floor(F.col("month_idx") / 12).cast("int").alias("year"), F.col("top_charge").alias("total_amount"),
        (F.col("top_charge") * 12).cast(AMOUNT).alias("yearly_estimate"))
