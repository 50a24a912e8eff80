"""Connected components against a plain union-find."""

import random

from subledger.operators.components import connected_components
from subledger.operators.identity import identity_clusters


def expected(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def found(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    rows = connected_components(edges).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_graphs(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(None, 3), (8, None), (9, 9), (2, 1), (2, 1)]
    assert found(spark, pairs) == expected(pairs)


def test_no_edges(spark):
    assert found(spark, []) == {}


def test_a_long_chain_of_subscribers(spark):
    # Subscriber i shares an e-mail with i-1 or a phone with i+1, in shuffled id order.
    n = 10_000
    ids = list(range(n))
    random.Random(1).shuffle(ids)
    rows = [(ids[i], f"m{i // 2}@x.example", f"555{(i + 1) // 2:07d}") for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id long, email string, phone_number string")
    assert [tuple(r) for r in identity_clusters(df).select("cluster_id", "cluster_size").distinct().collect()] == [(0, n)]
