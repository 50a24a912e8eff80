"""Coverage spans and identity clusters equal brute-force answers on
generated rows (all values are made up for the test)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from subledger.operators.identity import identity_clusters
from subledger.operators.spans import coverage_spans

span_row = st.tuples(st.integers(1, 3), st.integers(0, 900), st.integers(-3, 120))


def sweep(rows):
    out = []
    for cust in sorted({c for c, _, _ in rows}):
        ranges = sorted((s, e) for c, s, e in rows if c == cust and s <= e)
        cur = None
        for s, e in ranges:
            if cur and s <= cur[1] + dt.timedelta(days=1):
                cur = (cur[0], max(cur[1], e), cur[2] + 1)
            else:
                if cur:
                    out.append((cust,) + cur)
                cur = (s, e, 1)
        if cur:
            out.append((cust,) + cur)
    return sorted(out)


@settings(max_examples=10, deadline=None)
@given(raw=st.lists(span_row, max_size=30))
def test_spans_equal_sweep(spark, raw):
    start = dt.date(2018, 1, 1)
    rows = [(c, start + dt.timedelta(days=s), start + dt.timedelta(days=s + length)) for c, s, length in raw]
    df = spark.createDataFrame([(i, c, s, e) for i, (c, s, e) in enumerate(rows)],
                               "cust_plan_id long, customer_id long, start_date date, end_date date")
    got = sorted(tuple(r) for r in coverage_spans(df).collect())
    assert got == sweep(rows)


contact = st.tuples(st.sampled_from([None, "", " a@x.example", "A@x.example", "b@x.example", "c@y.example"]),
                    st.sampled_from([None, "12-34", "555-123-4567", "(555) 123 4567", "555-999-0000", "5551112222"]))


def union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for cid, email, phone in rows:
        keys = []
        if email is not None and email.strip().lower():
            keys.append("e" + email.strip().lower())
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if len(digits) >= 7:
            keys.append("p" + digits)
        for k in keys:
            if k in seen:
                link(cid, seen[k])
            else:
                seen[k] = cid
    roots = {cid: find(cid) for cid, _, _ in rows}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return sorted((cid, r, sizes[r]) for cid, r in roots.items())


@settings(max_examples=8, deadline=None)
@given(contacts=st.lists(contact, min_size=1, max_size=15))
def test_clusters_equal_union_find(spark, contacts):
    rows = [(100 + i, e, p) for i, (e, p) in enumerate(contacts)]
    df = spark.createDataFrame(rows, "customer_id long, email string, phone_number string")
    got = sorted(tuple(r) for r in identity_clusters(df).collect())
    assert got == union_find(rows)
