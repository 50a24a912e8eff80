"""Approximate reports stay within their stated error bounds."""

from pyspark.sql import functions as F

from subledger.plans import quality, reports
from subledger.sources.tables import Tables


def test_distinct_registrants_within_five_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    est = {r.sp_id: r.customers_est for r in quality.approx_distinct_registrants(spark, path).collect()}
    exact = {r.sp_id: r.customers for r in reports.distinct_registrants_per_provider(spark, path).collect()}
    assert est.keys() == exact.keys()
    for sp, n in exact.items():
        assert abs(est[sp] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    path = f"{data_root}/sf0.01"
    approx = {r.year: r for r in quality.approx_bill_amount_quantiles(spark, path).collect()}
    amounts = {}
    for r in reports.bill_amounts(spark, path).where(F.col("total_amount").isNotNull()).collect():
        amounts.setdefault(r.year, []).append(float(r.total_amount))
    assert approx.keys() == amounts.keys()
    for year, values in amounts.items():
        values.sort()
        n = len(values)
        assert approx[year].amounts_counted == n
        for q, got in ((0.5, approx[year].median_amount), (0.9, approx[year].p90_amount)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_buyers_bounds(spark, data_root):
    path = f"{data_root}/sf0.01"
    orders = Tables(spark, path).device_orders.dropDuplicates(["order_id"])
    n = orders.count()
    exact = {r.customer_id: r["count"] for r in orders.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.orders_est for r in quality.approx_top_device_buyers(spark, path).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= got.keys()
    assert all(exact[c] >= 0.009 * n and abs(exact[c] - e) <= 0.001 * n for c, e in got.items())
