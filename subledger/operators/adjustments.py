"""Repricing only the bills that changed subscriptions can touch.

A bill's amount depends on the subscriptions of its customer that are active
in the billed month. So a changed subscription touches the months that it
covered before or covers now, of the customer that had or has it. Only the
bills of these customer months are priced, before and after the changes, and
only subscriptions of these customers are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.pricing import first_month_index_on_or_after, last_month_index_on_or_before, month_index
from subledger.operators.joins import broadcast_if_small
from subledger.operators.pricing import billed_month_range, subscription_plans
from subledger.operators.replay import last_states, outcomes
from subledger.schema import AMOUNT
from subledger.sources.interim import materialize

IMAGE = ["customer_id", "plan_id", "start_date", "end_date"]


def changed_subscriptions(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscriptions that the valid ``changes`` leave different: one row with
    ``era`` 'before' and one with 'after', where each exists."""
    last = last_states(outcomes(subscriptions, changes, "cust_plan_id", IMAGE), "cust_plan_id")
    keys = broadcast_if_small(last, last.count(), 64)
    now = F.when(F.col("present"), F.struct(*[F.col(f"image.{c}") for c in IMAGE]))
    known = subscriptions.select("cust_plan_id", F.struct(*IMAGE).alias("before"))
    both = (keys.select("cust_plan_id", now.alias("after"))
            .join(known.join(keys.select("cust_plan_id"), "cust_plan_id", "left_semi"), "cust_plan_id", "left")
            .where(~F.col("before").eqNullSafe(F.col("after"))))
    eras = F.array(*[F.struct(F.lit(era).alias("era"), F.col(era).alias("image")) for era in ("before", "after")])
    return both.select("cust_plan_id", F.explode(eras).alias("e")).where("e.image is not null").select(
        "cust_plan_id", "e.era", "e.image.*")


def _by_month(subscriptions: DataFrame, tariffs: DataFrame, first: int, last: int) -> DataFrame:
    """Each subscription once for every month in which it is active."""
    low = F.greatest(first_month_index_on_or_after("start_date"), F.lit(first))
    high = F.least(last_month_index_on_or_before("end_date"), F.lit(last))
    dated = subscriptions.where("customer_id is not null and start_date is not null and end_date is not null")
    return subscription_plans(dated, tariffs).where(low <= high).select(
        "customer_id", F.explode(F.sequence(low, high)).alias("month_idx"), "cust_plan_id", "monthly_charges", "era")


def bill_adjustments(bills: DataFrame, subscriptions: DataFrame, tariffs: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each bill whose amount differs once ``changes`` (valid ones,
    typed as by ``feed.subscription_changes``) are applied: old_amount,
    new_amount and their difference, in which a missing amount counts as 0."""
    first, last = billed_month_range(bills)
    changed = materialize(changed_subscriptions(subscriptions, changes), "changed-subscriptions")
    moved = materialize(_by_month(changed, tariffs, first or 0, -1 if last is None else last), "changed-months")
    months = moved.select("customer_id", "month_idx").distinct()
    months = broadcast_if_small(months, months.count(), 24)
    customers = moved.select("customer_id").distinct()
    customers = broadcast_if_small(customers, customers.count(), 16)
    keys = changed.select("cust_plan_id").distinct()
    keys = broadcast_if_small(keys, keys.count(), 16)
    same = subscriptions.join(customers, "customer_id", "left_semi").join(keys, "cust_plan_id", "left_anti")
    same = _by_month(same.withColumn("era", F.lit("both")), tariffs, first or 0, -1 if last is None else last)
    active = same.join(months, ["customer_id", "month_idx"], "left_semi").unionByName(moved)
    # The active subscription with the highest id sets the amount.
    amount = lambda era: F.max_by("monthly_charges", F.when(F.col("era").isin(era, "both"), F.col("cust_plan_id")))
    priced = active.groupBy("customer_id", "month_idx").agg(amount("before").alias("old_amount"), amount("after").alias("new_amount"))
    differing = priced.where(~F.col("old_amount").eqNullSafe(F.col("new_amount")))
    zero = F.lit(0)
    return (bills.withColumn("month_idx", month_index("year", "month")).join(differing, ["customer_id", "month_idx"])
            .select("transaction_id", "customer_id", "month", "year", "old_amount", "new_amount",
                    (F.coalesce("new_amount", zero) - F.coalesce("old_amount", zero)).cast(AMOUNT).alias("difference")))
