"""SQL users see the same tables, views and pricing as the DataFrame jobs."""

from subledger.operators.pricing import plan_charges
from subledger.plans import reports
from subledger.plans.sql_catalog import register
from subledger.sources.tables import Tables


def test_sql_functions_and_views(spark, data_root):
    path = f"{data_root}/odd"
    register(spark, path)
    got = spark.sql("SELECT plan_id, price, cycle, monthly_charges(price, cycle) AS monthly_charges FROM tariffs")
    want = plan_charges(Tables(spark, path).tariffs)
    assert sorted(got.collect()) == sorted(want.collect())
    labels = spark.sql("SELECT plan_id, services_included(has_wifi, has_tv, has_mobile) AS s FROM tariffs")
    view = spark.sql("SELECT plan_id, services_included AS s FROM provider_plans")
    assert set(view.collect()) <= set(labels.collect())
    assert spark.sql("SELECT count(*) FROM customer_plans").first()[0] == reports.customer_plans(spark, path).count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
