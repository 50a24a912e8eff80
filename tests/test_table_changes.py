"""Statement-level changes return the right snapshot and audit rows."""

import datetime as dt

import pytest
from subledger.schema import SUBSCRIBERS

AT = dt.datetime(2024, 5, 1, 12, 0)
COLS = SUBSCRIBERS.names


def people(spark):
    # Made-up subscribers.
    rows = [(1, "Ann", "Lee", "1 Main St", "Austin", "TX", 73301, None, "ann@x.example", dt.date(1980, 1, 2)),
            (2, "Bo", "Kim", "2 Main St", "Boston", "MA", 2101, "555-0100", "bo@x.example", None)]
    return spark.createDataFrame(rows, SUBSCRIBERS.struct)


def test_store_table_round_trip_partitioned(spark, data_root):
    import tempfile

    from subledger.sources.tables import Tables, store_table
    src = Tables(spark, f"{data_root}/sf0.001")
    root = tempfile.mkdtemp(prefix="store-")
    store_table(src.bills, "bills", root, partition_by=["year"])
    back = Tables(spark, root).bills
    assert back.columns == src.bills.columns
    assert back.count() == src.bills.count()
    plan = back.where("year = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_update_from_keeps_row_count_and_latest_source(spark):
    from subledger.operators.maintenance import update_from
    details = spark.createDataFrame([(1, None, "a"), (2, "x", None), (3, "y", "b")],
                                    "mplan_id long, calling string, sms string")
    patches = spark.createDataFrame([(1, "Roaming", "Unlimited", 1), (1, "Unlimited", "Roaming", 2), (9, "z", "z", 1)],
                                    "mplan_id long, calling string, sms string, seq int")
    out = update_from(details, patches, "mplan_id", ["calling", "sms"], order_by="seq")
    assert out.columns == details.columns
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Unlimited", "Roaming"), (2, "x", None), (3, "y", "b")]
