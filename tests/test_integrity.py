"""Planted faults are found; a strict write refuses a dirty batch."""

import tempfile

import pytest
from pyspark.sql import functions as F

from subledger.operators import integrity
from subledger.operators.joins import unknown_references
from subledger.plans.quality import strict_write
from subledger.sources.tables import Tables


def test_planted_violations_are_reported(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    tables = {name: getattr(t, name) for name in integrity.REPORT_TABLES}
    clean_ids = [r.customer_id for r in tables["subscribers"].where(F.col("email").like("%@%.%"))
                 .select("customer_id").limit(2).collect()]
    bad_email, dropped_city = clean_ids
    subs = tables["subscribers"]
    tables["subscribers"] = subs.withColumns({
        "email": F.when(F.col("customer_id") == bad_email, F.lit("no-at-sign.example")).otherwise(F.col("email")),
        "city": F.when(F.col("customer_id") == dropped_city, F.lit(None)).otherwise(F.col("city"))})
    tables["bills"] = tables["bills"].unionByName(tables["bills"].limit(1))
    report = {(r.table_name, r.rule, r.row_key) for r in integrity.integrity_report(tables).collect()}
    assert ("subscribers", "email", bad_email) in report
    assert ("subscribers", "not_null:city", dropped_city) in report
    assert any(t == "bills" and rule == "duplicate_key" for t, rule, _ in report)


def test_email_rule_examples(spark):
    df = spark.createDataFrame([(1, "@."), (2, "a.b@c"), (3, None)], "customer_id long, email string")
    found = {r.row_key for r in integrity.check_email(df).collect()}
    assert found == {2}


def test_strict_write_refuses_dirty_tables(spark, data_root):
    with pytest.raises(integrity.IntegrityError):
        strict_write(spark, f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="strict-"))


def test_repeated_keys_are_found_without_a_hash_table_of_all_keys(spark):
    plans = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (None,)], "plan_id long")
    found = integrity.check_primary_key(plans, "tariffs")
    assert [tuple(r) for r in found.collect()] == [("tariffs", "duplicate_key", 2)]
    assert "count(" not in found._jdf.queryExecution().toString()


def test_rows_meet_only_the_references_that_name_no_row(spark):
    rows = spark.createDataFrame([(1,), (7,), (7,), (None,)], "customer_id long")
    keys = spark.range(5).union(spark.range(5))
    unknown = unknown_references(rows, keys)
    assert [r[0] for r in unknown.collect()] == [7]
    plan = rows.join(unknown, F.col("customer_id") == F.col("__ref"), "left")._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan
