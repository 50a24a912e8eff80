"""The chunked replay equals a plain sequential fold of the changes."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from subledger.operators.replay import replay

IMAGE = ["name", "city"]
BASE_SCHEMA = "customer_id long, name string, city string"
CHANGE_SCHEMA = "change_id long, changed_at timestamp_ntz, action string, customer_id long, name string, city string"


def fold(base, changes):
    """Brute force: apply changes one by one in (changed_at, change_id) order."""
    table = {k: (n, c) for k, n, c in base}
    applied = []
    for cid, at, action, key, name, city in sorted(changes, key=lambda r: (r[1], r[0])):
        present = key in table
        if action == "I" and not present:
            table[key] = (name, city)
            applied.append((cid, action, key, name, city))
        elif action == "U" and present:
            applied.append((cid, action, key) + table[key])
            table[key] = (name, city)
        elif action == "D" and present:
            applied.append((cid, action, key) + table.pop(key))
    return sorted((k,) + v for k, v in table.items()), sorted(applied)


change = st.tuples(st.sampled_from(["I", "U", "D"]), st.integers(1, 3), st.integers(0, 400),
                   st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y"]))


@settings(max_examples=12, deadline=None)
@given(base_keys=st.sets(st.integers(1, 3)), raw=st.lists(change, max_size=25))
def test_chunked_replay_equals_sequential_fold(spark, base_keys, raw):
    base = [(k, f"n{k}", "base") for k in sorted(base_keys)]
    start = dt.datetime(2024, 1, 1)
    # Days spread over more than a year, so keys cross many monthly chunks;
    # repeated days give ties on changed_at that change_id breaks.
    changes = [(i + 1, start + dt.timedelta(days=day), a, k, n, c) for i, (a, k, day, n, c) in enumerate(raw)]
    snap, applied = replay(spark.createDataFrame(base, BASE_SCHEMA),
                           spark.createDataFrame(changes, CHANGE_SCHEMA), "customer_id", IMAGE)
    want_snap, want_applied = fold(base, changes)
    assert sorted(tuple(r) for r in snap.collect()) == want_snap
    got = sorted(tuple(r) for r in applied.select("change_id", "action", "customer_id", *IMAGE).collect())
    assert got == want_applied


def test_insert_update_update_delete_audits_old_images(spark):
    # A1: insert with city A, update to B, update to B again, delete.
    t = dt.datetime(2024, 3, 1)
    changes = [(1, t, "I", 7, "n", "A"), (2, t + dt.timedelta(days=40), "U", 7, "n", "B"),
               (3, t + dt.timedelta(days=80), "U", 7, "n", "B"), (4, t + dt.timedelta(days=120), "D", 7, None, None)]
    snap, applied = replay(spark.createDataFrame([], BASE_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA),
                           "customer_id", IMAGE)
    assert snap.count() == 0
    rows = [(r.action, r.city) for r in applied.orderBy("change_id").collect()]
    assert rows == [("I", "A"), ("U", "A"), ("U", "B"), ("D", "B")]
