"""Integrity checks over the subscription tables.

Every check returns violations as (table_name, rule, row_key), row_key
being the row's first column, so that all checks union into one report. A
strict write refuses a batch whose report is not empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.pricing import CYCLE_MONTHS, normalized_cycle
from subledger.functions.text import email_ok
from subledger.operators.joins import unknown_references
from subledger.schema import TABLES

# Columns that must not be NULL, per table.
NOT_NULL = {
    "providers": ("sp_id", "sp_name", "sp_email", "sp_contact"),
    "tariffs": ("sp_id", "has_tv", "has_wifi", "has_mobile"),
    "subscribers": ("customer_id", "customer_fname", "customer_lname", "address_line1", "city", "state",
                    "zipcode", "email"),
    "signups": ("sp_id", "customer_id"),
    "bills": ("transaction_id", "customer_id", "month", "year"),
    "device_orders": ("order_id", "customer_id", "asset_id", "order_date", "quantity"),
}

# (table, column, parent table, parent column) for every reference.
FOREIGN_KEYS = (
    ("tariffs", "sp_id", "providers", "sp_id"),
    ("devices", "sp_id", "providers", "sp_id"),
    ("signups", "sp_id", "providers", "sp_id"),
    ("subscriptions", "plan_id", "tariffs", "plan_id"),
    ("wifi_terms", "wplan_id", "tariffs", "plan_id"),
    ("tv_terms", "tplan_id", "tariffs", "plan_id"),
    ("mobile_terms", "mplan_id", "tariffs", "plan_id"),
    ("signups", "customer_id", "subscribers", "customer_id"),
    ("subscriptions", "customer_id", "subscribers", "customer_id"),
    ("bills", "customer_id", "subscribers", "customer_id"),
    ("device_orders", "customer_id", "subscribers", "customer_id"),
    ("device_orders", "asset_id", "devices", "asset_id"),
)

REPORT_TABLES = ("providers", "tariffs", "wifi_terms", "tv_terms", "mobile_terms", "devices", "subscribers",
                 "signups", "subscriptions", "bills", "device_orders")


class IntegrityError(ValueError):
    pass


def _violations(df: DataFrame, table: str, rule: str, failed) -> DataFrame:
    key = TABLES[table].key
    return df.where(failed).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                   F.col(key).cast("bigint").alias("row_key"))


def check_not_null(df: DataFrame, table: str, columns) -> DataFrame:
    """One scan: each row lists its NULL required columns, exploded."""
    key = TABLES[table].key
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]),
                      lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(failed).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "row_key"))


def check_primary_key(df: DataFrame, table: str) -> DataFrame:
    """Keys on several rows. Nearly all keys differ, so they are sorted, which
    takes less memory than a hash table of them and can spill."""
    key = TABLES[table].key
    before = F.lag(key).over(Window.partitionBy(key).orderBy(key))
    return (df.select(key).where(F.col(key).isNotNull()).withColumn("__before", before).where("__before is not null")
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.col(key).cast("bigint").alias("row_key")).distinct())


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null references absent from the parent; NULL passes."""
    key = TABLES[table].key
    parents = parent.select(F.col(parent_column).alias(column))
    return (child.where(F.col(column).isNotNull()).select(key, column)
            .join(parents, column, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(f"fk:{column}").alias("rule"),
                    F.col(key).cast("bigint").alias("row_key")))


def check_foreign_keys(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Every reference check. The distinct references to a parent, of all its
    children together, are looked up once; the children's rows are then met
    only with the few references that name no row, so they are neither sorted
    nor shuffled as long as those are few."""
    out = []
    for parent, parent_column in dict.fromkeys((p, pc) for _, _, p, pc in FOREIGN_KEYS):
        children = [(table, column) for table, column, p, pc in FOREIGN_KEYS if (p, pc) == (parent, parent_column)]
        refs = reduce(DataFrame.union, [tables[t].select(c) for t, c in children])
        unknown = unknown_references(refs, tables[parent].select(parent_column))
        for table, column in children:
            lost = tables[table].join(unknown, F.col(column) == F.col("__ref"), "left_semi")
            out.append(_violations(lost, table, f"fk:{column}", F.lit(True)))
    return out


def check_email(subscribers: DataFrame) -> DataFrame:
    return _violations(subscribers, "subscribers", "email",
                       F.col("email").isNotNull() & ~email_ok("email"))


def check_cycle(tariffs: DataFrame) -> DataFrame:
    return _violations(tariffs, "tariffs", "cycle",
                       F.col("cycle").isNotNull() & ~normalized_cycle("cycle").isin(*CYCLE_MONTHS))


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every not-null, key, reference, e-mail and cycle violation, each once."""
    parts = [check_not_null(tables[t], t, cols) for t, cols in NOT_NULL.items()]
    parts += [check_primary_key(tables[t], t) for t in REPORT_TABLES]
    parts += check_foreign_keys(tables)
    parts += [check_email(tables["subscribers"]), check_cycle(tables["tariffs"])]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.distinct()


def check_delete(keys: DataFrame, key: str, children: dict[str, DataFrame]) -> DataFrame:
    """Parents that cannot be deleted: (key, child_table, child_rows) for
    every child table still holding rows that refer to them."""
    parts = []
    for name, child in children.items():
        hits = child.select(key).join(keys.select(key), key, "left_semi")
        parts.append(hits.groupBy(key).agg(F.count(F.lit(1)).alias("child_rows"))
                     .select(key, F.lit(name).alias("child_table"), "child_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_clean(report: DataFrame) -> None:
    """Refuse a strict write: raise when the report holds any violation."""
    first = report.limit(1).collect()
    if first:
        raise IntegrityError(f"integrity violations, for example {first[0].asDict()}")


def plan_detail_mismatches(tariffs: DataFrame, wifi_terms: DataFrame, tv_terms: DataFrame,
                           mobile_terms: DataFrame) -> DataFrame:
    """Plans whose service flags disagree with the detail tables: a flag
    without a detail row, a detail row without the flag, or a detail row of
    an unknown plan."""
    parts = []
    plans = tariffs.select("plan_id", "has_wifi", "has_tv", "has_mobile")
    for service, flag, detail, id_col in (("wifi", "has_wifi", wifi_terms, "wplan_id"),
                                          ("tv", "has_tv", tv_terms, "tplan_id"),
                                          ("mobile", "has_mobile", mobile_terms, "mplan_id")):
        ids = detail.select(F.col(id_col).alias("plan_id")).distinct()
        missing = plans.where(F.col(flag)).join(ids, "plan_id", "left_anti").select(
            "plan_id", F.lit(service).alias("service"), F.lit("missing_detail").alias("problem"))
        unflagged = ids.join(plans.where(~F.col(flag)), "plan_id", "left_semi").select(
            "plan_id", F.lit(service).alias("service"), F.lit("unflagged_detail").alias("problem"))
        unknown = ids.join(plans, "plan_id", "left_anti").select(
            "plan_id", F.lit(service).alias("service"), F.lit("unknown_plan").alias("problem"))
        parts += [missing, unflagged, unknown]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
