"""Data-quality reports: repeated rows and keys, long values, and
registrations without a subscription behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_registrations(signups: DataFrame) -> DataFrame:
    """(customer_id, sp_id) pairs registered more than once."""
    return (signups.groupBy("customer_id", "sp_id")
            .agg(F.count(F.lit(1)).alias("registrations"), F.min("reg_date").alias("first_reg_date"))
            .where(F.col("registrations") > 1))


def repeated_bills(bills: DataFrame) -> DataFrame:
    """Customers billed more than once for the same month."""
    return (bills.groupBy("customer_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("bills"), F.min("transaction_id").alias("first_transaction_id"))
            .where(F.col("bills") > 1))


def redelivered_orders(device_orders: DataFrame) -> DataFrame:
    """order_ids on two or more rows, and whether all their rows agree.
    Whole rows are grouped first (a map-side combine folds local copies),
    then the distinct variants are counted per order_id."""
    variants = device_orders.groupBy(*device_orders.columns).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("order_id")
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
            .select("order_id", "copies", (F.col("variants") == 1).alias("identical")))


def long_emails(subscribers: DataFrame, longer_than: int = 30) -> DataFrame:
    """E-mails longer than ``longer_than`` characters, blanks included."""
    length = F.char_length("email")
    return (subscribers.where(length > longer_than)
            .select("customer_id", "email", length.cast("int").alias("email_length")))


def unsubscribed_registrations(signups: DataFrame, subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Registrations of customers holding no subscription to a known plan."""
    holders = (subscriptions.select("customer_id", "plan_id")
               .join(tariffs.select("plan_id"), "plan_id", "left_semi").select("customer_id").distinct())
    return signups.join(holders, "customer_id", "left_anti").select("reg_id", "customer_id", "sp_id")
