"""Curve positions, balance, and how many shards a filter touches."""

import numpy as np

from subledger.llm.hilbert import hilbert_index, hilbert_shards, write_shards
from subledger.session import new_run_dir


def test_neighbours_on_the_curve_touch():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1)
        assert set(steps) == {1}


def test_shards_are_even_and_narrow(spark):
    rows = [(i, ["src1", "src2", "src3", None][i * 7 % 4] if i % 3 else "src1", i * 7919 % 1000, "x") for i in range(4003)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n_chars long, shard string").drop("shard")
    out = hilbert_shards(df, ["source", "n_chars"], 16, ["doc_id"])
    got = out.collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16)) and {len(s) for s in slots.values()} <= {250, 251}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.n_chars < 60}) <= 9 and len({r.shard for r in got if r.source == "src3"}) <= 9
    path = f"{new_run_dir(spark, 'shards')}/out"
    write_shards(out, path)
    assert sorted(map(tuple, spark.read.parquet(path).select(out.columns).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, n_chars long")
    assert hilbert_shards(df, ["source", "n_chars"], 4, ["doc_id"]).count() == 0
