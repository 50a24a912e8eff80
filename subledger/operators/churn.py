"""Customers that providers gain and lose from month to month, and how long
customers stay.

Months are counted by their first day. A subscription is an event where it
begins to cover months and another where it ends; summed up over a customer's
events with a provider they tell when the first subscription begins and the
last one ends. Events that fall in one month are added together first, so a
customer with very many subscriptions has at most two events a month with a
provider. Providers' counts are running sums over gains and losses, and no
subscription is expanded into the months that it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.pricing import first_month_index_on_or_after, last_month_index_on_or_before
from subledger.operators.pricing import subscription_plans
from subledger.schema import AMOUNT


def provider_moves(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """customer_id, sp_id, month_idx and ``move``: 1 where the customer comes
    to the provider, -1 where they have left."""
    low, high = first_month_index_on_or_after("start_date"), last_month_index_on_or_before("end_date")
    terms = (subscriptions.where("customer_id is not null and start_date is not null and end_date is not null").where(low <= high)
             .join(tariffs.select("plan_id", "sp_id"), "plan_id"))
    ends = F.array(F.struct(low.alias("month_idx"), F.lit(1).alias("step")), F.struct((high + 1).alias("month_idx"), F.lit(-1).alias("step")))
    steps = (terms.select("customer_id", "sp_id", F.explode(ends).alias("e"))
             .groupBy("customer_id", "sp_id", "e.month_idx").agg(F.sum("e.step").alias("step")))
    held = F.sum("step").over(Window.partitionBy("customer_id", "sp_id").orderBy("month_idx"))
    move = F.when(F.col("held") == F.col("step"), F.least("held", F.lit(1))).when(F.col("held") == 0, -1)
    return (steps.where("step != 0").withColumn("held", held).select("customer_id", "sp_id", "month_idx", move.cast("int").alias("move"))
            .where("move is not null"))


def provider_churn(moves: DataFrame) -> DataFrame:
    """One row for each provider and month with customers: ``active`` on its
    first day, ``gained`` and ``lost`` since the first of the month before, and
    ``switched``, those of the lost who came to another provider meanwhile.
    ``moves`` is read twice, so callers write it first."""
    came = moves.where("move = 1").select("customer_id", "month_idx", F.lit(True).alias("came")).distinct()
    events = (moves.join(came, ["customer_id", "month_idx"], "left").groupBy("sp_id", "month_idx").agg(
        F.count_if(F.col("move") == 1).alias("gained"), F.count_if(F.col("move") == -1).alias("lost"),
        F.count_if((F.col("move") == -1) & F.col("came")).alias("switched")))
    # From here on there is at most one row for each provider and month.
    by_month = Window.partitionBy("sp_id").orderBy("month_idx")
    running = events.withColumn("active", F.sum(F.col("gained") - F.col("lost")).over(by_month))
    until = F.coalesce(F.lead("month_idx").over(by_month) - 1, F.col("month_idx"))
    every = running.withColumn("until", until).withColumn("at", F.explode(F.sequence("month_idx", "until")))
    count = lambda c: F.when(F.col("at") == F.col("month_idx"), F.col(c)).otherwise(0).cast("long").alias(c)
    return (every.select("sp_id", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
                         F.col("active").cast("long").alias("active"), count("gained"), count("lost"), count("switched"))
            .where("active > 0 or gained > 0 or lost > 0"))


def retention_by_cohort(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Customers by the month of their first subscription, followed through all
    later months: how many there are, are still subscribed, have come back
    after a month without, and what they pay.

    Subscriptions are reduced to one row for each customer and month first, so
    a customer's months fit a window however many subscriptions they have."""
    low, high = first_month_index_on_or_after("start_date"), last_month_index_on_or_before("end_date")
    dated = subscriptions.where("customer_id is not null and start_date is not null and end_date is not null").where(low <= high)
    months = (subscription_plans(dated, tariffs).select("customer_id", F.explode(F.sequence(low, high)).alias("at"), "monthly_charges")
              .groupBy("customer_id", "at").agg(F.sum("monthly_charges").alias("paid")))
    own = Window.partitionBy("customer_id")
    before = F.lag("at").over(own.orderBy("at"))
    counts = (months.select("at", "paid", F.min("at").over(own).alias("cohort"), (before < F.col("at") - 1).alias("back"))
              .groupBy("cohort", "at").agg(F.count(F.lit(1)).alias("active"), F.count_if("back").alias("returned"),
                                           F.sum("paid").cast(AMOUNT).alias("monthly_total")))
    first_day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1))
    # Every customer is active in the cohort's first month.
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("at"))
    return counts.select(first_day("cohort").alias("cohort_month"), first_day("at").alias("month"), size.alias("customers"),
                         "active", "returned", "monthly_total")
