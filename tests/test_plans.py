"""Physical plans of the jobs: no Python UDFs, no cartesian products or
nested-loop joins, and filters reach the Parquet scans."""

import pytest

from subledger.plans import billing, changes, quality, reports

JOBS = [reports.bill_amounts, reports.leading_provider_by_year, reports.customer_summary, reports.bill_plan_lines,
        reports.bill_order_lines, reports.provider_revenue_ranking, quality.integrity_report,
        quality.subscription_coverage_spans, changes.subscriber_state_as_of, billing.monthly_billing_run]

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_slow_operators(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not [b for b in BANNED if b in plan], plan


def test_period_filters_reach_scans(spark, data_root):
    plan = plan_of(reports.bill_plan_lines(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(start_date), IsNotNull(end_date), LessThanOrEqual(start_date" in plan \
        or ("LessThanOrEqual(start_date" in plan and "GreaterThanOrEqual(end_date" in plan), plan
    plan = plan_of(reports.bill_order_lines(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThanOrEqual(order_date" in plan, plan


def test_year_filter_reaches_bill_scan(spark, data_root):
    plan = plan_of(reports.leading_provider_for_year(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(year,2019)" in plan, plan


def test_broadcast_only_when_measured_size_fits(spark):
    from subledger.operators.joins import broadcast_if_small
    big = spark.range(1000).withColumnRenamed("id", "k")
    keys = spark.range(10).withColumnRenamed("id", "k").checkpoint()
    joined = big.join(broadcast_if_small(keys, 10, 16), "k", "left_semi")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert broadcast_if_small(keys, 10, 16) is keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert broadcast_if_small(keys, 10 ** 9, 16) is keys
