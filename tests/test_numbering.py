"""Consecutive ids follow the sort order and not the partitioning."""

from subledger.operators.numbering import assign_identity


def test_consecutive_and_partition_independent(spark):
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 AS k", "id AS v")
    for parts, rows in ((1, 1_000_000), (7, 900), (13, 300)):
        out = assign_identity(df.repartition(parts), ["k"], "seq", 100, rows_per_range=rows)
        got = sorted((r.k, r.seq) for r in out.collect())
        assert got == [(k, 100 + k) for k in range(5000)]


def test_ties_broken_by_later_columns(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (0, 9), (1, 2)], "a long, b long")
    out = assign_identity(df, ["a", "b"], "n", 1)
    assert [(r.a, r.b, r.n) for r in out.orderBy("n").collect()] == [(0, 9, 1), (1, 1, 2), (1, 2, 3), (1, 3, 4)]


def test_zone_free_timestamps_keep_order_across_a_clock_change(spark):
    import datetime as dt
    # Local times around a spring-forward gap, as zone-free timestamps.
    times = [dt.datetime(2024, 3, 10, 1, 50) + dt.timedelta(minutes=5 * i) for i in range(40)]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "at timestamp_ntz, i long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = assign_identity(df, ["at", "i"], "n", 1, rows_per_range=4)
        assert [r.i for r in out.orderBy("n").collect()] == list(range(40))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_many_rows_share_the_first_sort_value(spark):
    df = spark.range(0, 6000).selectExpr("7 AS day", "(id * 7919) % 6000 AS k")
    out = assign_identity(df, ["day", "k"], "n", 1)
    assert sorted((r.k, r.n) for r in out.collect()) == [(k, k + 1) for k in range(6000)]
