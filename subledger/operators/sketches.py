"""Approximate aggregates: distinct counts by HyperLogLog++, quantiles by
Greenwald-Khanna summaries, and heavy hitters. All merge map-side partial
states, so a provider or year holding most rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.operators.pricing import distinct_orders


def approx_distinct_registrants(signups: DataFrame, rsd: float = 0.01) -> DataFrame:
    return signups.groupBy("sp_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est"))


def approx_amount_quantiles(priced_bills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of non-null bill amounts per year; rank
    error at most count / accuracy."""
    amounts = priced_bills.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9], accuracy)
    return (amounts.groupBy("year").agg(q.alias("q"), F.count(F.lit(1)).alias("amounts_counted"))
            .select("year", F.col("q")[0].alias("median_amount"), F.col("q")[1].alias("p90_amount"),
                    "amounts_counted"))


def top_device_buyers(device_orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all distinct orders, with
    their order counts.

    Counts per customer are exact (orders deduplicated by order_id, then a
    partial count per customer), so they are within any error bound; the
    grand total is one scalar from the same small per-customer table.
    """
    counts = (distinct_orders(device_orders, "customer_id").groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("orders_est")))
    total = counts.agg(F.sum("orders_est")).first()[0] or 0
    return counts.where(F.col("orders_est") >= F.lit(share * total))
