"""Collision counting against all cosines."""

import numpy as np

from subledger.llm import near_vectors
from tests.test_components import expected


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(near_vectors, "COMPARED_AT_ONCE", 30)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((900, 24))
    for i in range(300, 900):  # copies at cosines from about 0.85 to 1
        x[i] = x[i % 300] * rng.uniform(0.5, 2) + rng.uniform(0, 0.6) * rng.standard_normal(24) if i % 5 else x[i % 300]
    labels = rng.integers(0, 3, 900) * 0 + np.arange(900) % 300 % 3
    vectors = [[float(np.float32(v)) for v in row] for row in x]
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [1.0, 2.0], vectors[0]]
    labels = [int(v) for v in labels] + [0] * 7 + [None]
    df = spark.createDataFrame([(i, v, k, 1) for i, (v, k) in enumerate(zip(vectors, labels))],
                               "vec_id long, embedding array<float>, label int, size int")
    got = {r.vec_id: r for r in near_vectors.vector_components(df).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels[:900])[:, None] == np.array(labels[:900])) & ~np.eye(900, dtype=bool)
    found = np.array([got[i].n_links for i in range(900)])
    assert near.sum() > 1000 and (found <= near.sum(axis=1)).all() and found.sum() >= 0.995 * near.sum()
    root = expected(list(zip(*map(lambda a: a.tolist(), np.nonzero(near)))))
    assert np.mean([got[i].component_id == root.get(i, i) for i in range(900)]) > 0.99
    assert [(got[i].n_links, got[i].component_id) for i in range(900, 908)] == [(0, 900), (0, 901), (0, 902), (0, 903), (0, 904), (1, 905), (1, 905), (0, 907)]
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_empty_table(spark):
    assert near_vectors.vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
