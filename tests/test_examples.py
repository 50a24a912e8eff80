"""Hand-computed examples on small tables built here (values are invented)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subledger.functions.pricing import monthly_charge, services_included
from subledger.operators import billing, identity, maintenance, pricing, spans
from subledger.schema import TARIFFS

D = dt.date


def tariffs(spark, rows):
    """rows: (plan_id, sp_id, price, cycle, tv, wifi, mobile)."""
    return spark.createDataFrame(
        [(p, s, None, None, None if price is None else Decimal(price), c, tv, wifi, mob)
         for p, s, price, c, tv, wifi, mob in rows], TARIFFS.struct)


def test_monthly_charge_examples(spark):
    df = spark.createDataFrame(
        [(Decimal("76.30"), "Quarterly"), (Decimal("94.17"), "Yearly"), (Decimal("91.30"), "Half-Yearly"),
         (Decimal("66.12"), "Monthly"), (Decimal("10.00"), None), (Decimal("10.00"), "Weekly"),
         (Decimal("12.00"), "yearly  "), (Decimal("12.00"), " Yearly")], "price decimal(6,2), cycle string")
    got = [r.m for r in df.select(monthly_charge("price", "cycle").alias("m")).collect()]
    assert got == [Decimal("25.433"), Decimal("7.848"), Decimal("15.217"), Decimal("66.120"), None, None,
                   Decimal("1.000"), None]


def test_services_labels(spark):
    df = spark.createDataFrame([(True, False, False), (True, True, False), (True, True, True), (False, False, False)],
                               "has_wifi boolean, has_tv boolean, has_mobile boolean")
    assert [r.s for r in df.select(services_included().alias("s")).collect()] == [
        "WIFI, ", "WIFI, TV, ", "WIFI, TV, Mobile", ""]


def test_order_amounts(spark):
    orders = spark.createDataFrame(
        [(1, 5, 110, None, D(2020, 1, 1), 10), (2, 5, 999, None, D(2020, 1, 1), 3), (3, 5, 111, None, D(2020, 1, 1), 2),
         (1, 5, 110, None, D(2020, 1, 1), 10)],
        "order_id long, customer_id long, asset_id long, order_desc string, order_date date, quantity int")
    devices = spark.createDataFrame([(110, Decimal("52.14")), (111, None)], "asset_id long, price decimal(6,2)")
    got = {r.order_id: r.amount for r in pricing.priced_orders(orders, devices.withColumn("sp_id", F.lit(1).cast("long"))).collect()}
    assert got == {1: Decimal("521.400"), 2: Decimal("0.000"), 3: None}


def test_first_bill_after_december_start_and_its_price(spark):
    subs = spark.createDataFrame([(1, 100, 7, D(2016, 12, 27), D(2017, 6, 27))],
                                 "cust_plan_id long, customer_id long, plan_id long, start_date date, end_date date")
    plans = tariffs(spark, [(7, 1, "98.73", "Yearly", False, True, False)])
    bill = billing.billing_run(subs, subs, plans, 500000).collect()[0]
    assert (bill.transaction_id, bill.month, bill.year) == (500000, 1, 2017)
    assert (bill.total_amount, bill.yearly_estimate) == (Decimal("8.228"), Decimal("98.736"))


def test_highest_subscription_prices_overlapping_bill(spark):
    subs = spark.createDataFrame([(4, 9, 1, D(2015, 1, 1), D(2016, 1, 1)), (27, 9, 2, D(2015, 6, 1), D(2015, 12, 1))],
                                 "cust_plan_id long, customer_id long, plan_id long, start_date date, end_date date")
    plans = tariffs(spark, [(1, 1, "56.53", "Yearly", False, True, False), (2, 2, "79.18", "Quarterly", True, False, False)])
    bills = spark.createDataFrame([(1, 9, 8, 2015), (2, 9, 13, 2015)], "transaction_id long, customer_id long, month int, year int")
    got = {r.transaction_id: r.total_amount for r in pricing.bill_amounts(bills, subs, plans).collect()}
    assert got == {1: Decimal("26.393"), 2: None}


def test_statement_month_boundaries(spark):
    subs = spark.createDataFrame([(1, 9, 1, D(2019, 1, 1), D(2019, 12, 31)), (2, 9, 1, D(2018, 1, 1), None)],
                                 "cust_plan_id long, customer_id long, plan_id long, start_date date, end_date date")
    plans = tariffs(spark, [(1, 1, "60.00", "Monthly", False, True, False)])
    customers = spark.createDataFrame([(9,), (10,)], "customer_id long")
    orders = spark.createDataFrame([], "order_id long, customer_id long, asset_id long, order_desc string, order_date date, quantity int")
    devices = spark.createDataFrame([], "asset_id long, price decimal(6,2), sp_id long")
    for start, end, total in ((D(2019, 1, 1), D(2019, 1, 31), "0.000"), (D(2019, 1, 31), D(2019, 2, 1), "60.000")):
        lines = billing.statement_plan_lines(customers, subs, plans, start, end)
        olines = billing.statement_order_lines(customers, orders, devices, start, end)
        got = {r.customer_id: r.total_charges for r in billing.statement_totals(customers, lines, olines, start, end).collect()}
        assert got == {9: Decimal(total), 10: Decimal("0.000")}


def test_realign_keeps_or_takes_lowest(spark):
    signups = spark.createDataFrame([(1, 3001, 50, None), (2, 3004, 50, None), (3, 3009, 51, None)],
                                    "reg_id long, sp_id long, customer_id long, reg_date date")
    pairs = spark.createDataFrame([(50, 3003), (50, 3004)], "customer_id long, sp_id long")
    got = {r.reg_id: r.sp_id for r in maintenance.realign_registrations(signups, pairs).collect()}
    assert got == {1: 3003, 2: 3004, 3: 3009}


def test_states_and_cities(spark):
    df = spark.createDataFrame([(10000050, "x", "ZZ"), (10000061, "x", "ZZ"), (10000082, "x", "ZZ")],
                               "customer_id long, city string, state string")
    got = {r.customer_id: (r.state, r.city) for r in maintenance.assign_cities(maintenance.assign_states(df)).collect()}
    assert got == {10000050: ("TX", "Austin"), 10000061: ("MA", "Cambridge"), 10000082: ("CA", "Los Angeles")}


def test_terms_clamp_to_month_end(spark):
    df = spark.createDataFrame([(i, D(2024, 1, 31)) for i in range(1, 40)], "cust_plan_id long, start_date date")
    rows = maintenance.assign_terms(df, "terms-2024").collect()
    assert all(1 <= (r.end_date.year - 2024) * 12 + r.end_date.month - 1 <= 12 for r in rows)
    assert all(r.end_date.day in (28, 29, 30, 31) for r in rows)
    feb = [r for r in rows if r.end_date.month == 2]
    assert all(r.end_date == D(2024, 2, 29) for r in feb)


def test_identity_clusters_chain(spark):
    # Made-up contact details: 1-2 share an e-mail, 2-3 a phone, 4 is alone, 5 has a short phone.
    df = spark.createDataFrame(
        [(1, " A@x.example ", "555-000-1111"), (2, "a@X.example", "(555) 123-4567"), (3, "c@x.example", "555.123.4567"),
         (4, None, None), (5, "", "12-34")], "customer_id long, email string, phone_number string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_coverage_spans_merge_back_to_back(spark):
    rows = [(1, 9, D(2020, 1, 1), D(2020, 1, 31)), (2, 9, D(2020, 2, 1), D(2020, 3, 1)),
            (3, 9, D(2020, 3, 3), D(2020, 4, 1)), (4, 9, D(2021, 1, 5), D(2022, 6, 1)), (5, 9, D(2022, 2, 1), D(2022, 3, 1)),
            (6, 9, D(2022, 6, 2), D(2022, 7, 1)), (7, 9, D(2023, 1, 1), D(2022, 1, 1))]
    df = spark.createDataFrame(rows, "cust_plan_id long, customer_id long, start_date date, end_date date")
    got = sorted((r.span_start, r.span_end, r.subscriptions) for r in spans.coverage_spans(df).collect())
    assert got == [(D(2020, 1, 1), D(2020, 3, 1), 2), (D(2020, 3, 3), D(2020, 4, 1), 1), (D(2021, 1, 5), D(2022, 7, 1), 3)]
