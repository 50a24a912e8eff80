"""Subscribers that appear to be the same person.

Two subscribers are linked when their trimmed, lower-cased e-mails are equal
and non-empty, or their phone numbers reduced to digits are equal with at
least 7 digits; clusters are the connected components of these links.

Links are never expanded into pairs: every match key ties its members to
the smallest one (a partial aggregate, however many subscribers share the
key), and the components of these ties are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.text import digits_only
from subledger.operators.components import connected_components
from subledger.sources.interim import materialize

MIN_PHONE_DIGITS = 7


def match_keys(subscribers: DataFrame) -> DataFrame:
    """(customer_id, match_key) for every usable e-mail and phone number."""
    email = F.lower(F.trim("email"))
    phone = digits_only("phone_number")
    emails = subscribers.where(email.isNotNull() & (F.length(email) > 0)).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("match_key"))
    phones = subscribers.where(phone.isNotNull() & (F.length(phone) >= MIN_PHONE_DIGITS)).select(
        "customer_id", F.concat(F.lit("p:"), phone).alias("match_key"))
    return emails.unionByName(phones).distinct()


def identity_clusters(subscribers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its component) and
    cluster_size for every subscriber."""
    keys = materialize(match_keys(subscribers), "identity")
    first = keys.groupBy("match_key").agg(F.min("customer_id").alias("first_id"))
    found = connected_components(keys.join(first, "match_key"), "customer_id", "first_id")
    labels = (subscribers.select("customer_id").distinct()
              .join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
