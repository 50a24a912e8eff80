"""Merging people who are registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.text import digits_only
from subledger.operators.components import connected_components
from subledger.operators.identity import MIN_PHONE_DIGITS
from subledger.operators.joins import broadcast_if_small
from subledger.operators.pricing import distinct_orders
from subledger.schema import TABLES
from subledger.sources.interim import materialize

# What is counted for each table whose rows move: its name in the report.
MOVED = {"subscriptions": "subscriptions", "signups": "registrations", "bills": "bills", "device_orders": "orders"}


def duplicate_ids(subscribers: DataFrame) -> DataFrame:
    """customer_id and kept_customer_id of every subscriber that is merged into
    another. Two match when their names are equal and so are their e-mails or
    their phone numbers; matches chain, and the smallest id of a group stays.

    Each key ties its subscribers to the smallest of them, so a key that very
    many share makes no pairs."""
    text = lambda c: F.lower(F.trim(c))
    phone = digits_only("phone_number")
    contacts = F.array(F.when(F.length(text("email")) > 0, F.concat(F.lit("e:"), text("email"))),
                       F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), phone)))
    keys = materialize(subscribers.where("customer_fname is not null and customer_lname is not null").select(
        "customer_id", text("customer_fname").alias("first"), text("customer_lname").alias("last"),
        F.explode(contacts).alias("contact")).where("contact is not null"), "duplicate-keys")
    on = ["first", "last", "contact"]
    ties = keys.join(keys.groupBy(on).agg(F.min("customer_id").alias("least")), on).where("customer_id != least")
    found = connected_components(ties, "customer_id", "least")
    return found.where("node != component").select(F.col("node").alias("customer_id"), F.col("component").alias("kept_customer_id"))


def move_references(tables: dict[str, DataFrame], parent: str, moved: DataFrame, old: str, new: str) -> dict[str, DataFrame]:
    """The tables with every declared reference to ``parent`` rewritten where
    ``moved`` maps its ``old`` key to a ``new`` one. Which columns refer to the
    parent comes from the table declarations; no row is added or dropped."""
    out = {}
    for name, rows in tables.items():
        columns = rows.columns
        for key in (k for k in TABLES[name].foreign_keys if k.parent == parent):
            mapping = moved.select(F.col(old).alias(key.column), F.col(new).alias("__new"))
            rows = rows.join(mapping, key.column, "left").withColumn(key.column, F.coalesce("__new", key.column)).select(columns)
        out[name] = rows
    return out


def merge_subscribers(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(tables, report): the subscribers without duplicates, the tables that
    refer to them with the kept ids, and one row for each removed subscriber
    with the number of rows that moved."""
    moved = materialize(duplicate_ids(tables["subscribers"]), "duplicate-subscribers")
    # Few subscribers are duplicates, so the large tables are scanned without a shuffle where their ids fit.
    moved = broadcast_if_small(moved, moved.count(), 24)
    children = {name: rows for name, rows in tables.items() if name != "subscribers"}
    merged = move_references(children, "subscribers", moved, "customer_id", "kept_customer_id")
    merged["subscribers"] = tables["subscribers"].join(moved, "customer_id", "left_anti")
    counts = None
    for name, label in MOVED.items():
        rows = distinct_orders(children[name], "customer_id") if name == "device_orders" else children[name]
        part = rows.join(moved, "customer_id", "left_semi").select("customer_id", F.lit(label).alias("kind"))
        counts = part if counts is None else counts.unionByName(part)
    report = moved.join(counts, "customer_id", "left").groupBy("customer_id", "kept_customer_id").agg(
        *[F.count_if(F.col("kind") == label).alias(label) for label in MOVED.values()])
    return merged, report
