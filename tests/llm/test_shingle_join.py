"""The signature join against comparing all pairs."""

import re

import numpy as np

from subledger.llm import shingle_join
from subledger.llm.shingle_join import shingle_components, signatures
from tests.test_components import expected


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equals_all_pairs(spark, made_up_texts):
    rows = [(i, t, "extra") for i, t in enumerate(made_up_texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(
        spark.createDataFrame(rows, "doc_id long, text string, set_id string").repartition(5)).collect()}
    sets = [shingle_set(t) for t in made_up_texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = expected(pairs)
    assert len(pairs) > 30
    assert got == {i: (len(s), root.get(i, i)) for i, s in enumerate(sets)}


def test_blocks_of_a_signature_give_the_same_groups(spark, made_up_texts, monkeypatch):
    df = spark.createDataFrame(list(enumerate(made_up_texts)), "doc_id long, text string")
    whole = sorted(map(tuple, shingle_components(df).collect()))
    monkeypatch.setattr(shingle_join, "COMPARED_AT_ONCE", 2)
    assert sorted(map(tuple, shingle_components(df).collect())) == whole


def test_joinable_sets_always_share_a_signature():
    rng = np.random.default_rng(0)
    for _ in range(3000):
        n = int(rng.choice([4, 5, 7, 9, 15, 16, 31, 60, 130, 255, 256]))
        a = np.unique(rng.integers(0, 2 ** 63, n, dtype=np.uint64) * np.uint64(2))
        drop, add = rng.integers(0, n // 5 + 1), 0
        while (len(a) - drop) >= 0.8 * (len(a) + add + 1):
            add += 1
        b = np.unique(np.concatenate([rng.permutation(a)[drop:], rng.integers(0, 2 ** 63, add, dtype=np.uint64)]))
        common = len(np.intersect1d(a, b))
        if common >= 0.8 * (len(a) + len(b) - common):
            assert np.intersect1d(signatures(a, 0.8), signatures(b, 0.8)).size


def test_empty_table(spark):
    assert shingle_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
