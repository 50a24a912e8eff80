"""Runs against trying every period at every place."""

import random

import numpy as np

from subledger.llm.periodic_runs import PRIME, find_runs, periodic_runs, transform


def every_run(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_transform_gives_exact_correlations():
    rng = np.random.default_rng(1)
    for size in (8, 64, 128, 8192):
        a, b = rng.integers(0, PRIME, (2, 3, size)).astype(np.float64)
        product = transform(np.fmod(transform(a) * transform(b), PRIME), inverse=True)
        shift = rng.integers(size)
        turned = np.roll(b[:, ::-1], shift + 1, axis=1)
        want = [sum(int(x) * int(y) for x, y in zip(r, s)) * size % PRIME for r, s in zip(a, turned)]
        assert [int(x) % PRIME for x in product[:, shift]] == want


def test_runs_of_random_texts_with_loops(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 9, 900]))}" for _ in range(rng.choice([1, 11, 12, 13, 40, 150, 400]))]
        if rng.random() < 0.6:
            at = rng.randrange(len(words))
            period = 1 + rng.randrange((len(words) - at) // 2 + 1)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(words)
    df = spark.createDataFrame([(i, "\t ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for r in periodic_runs(df).collect():
        runs = every_run(texts[r.doc_id])
        assert sorted(map(tuple, r.runs)) == runs
        assert r.collapsed == collapse(texts[r.doc_id], runs)


def test_odd_rows(spark):
    # Made up: null and empty texts, repeated rows, one word for ever, capitals, and a column named like a result.
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "la " * 200_000, "x"), (4, "la " * 200_000, "x"), (5, "La la " * 8, "x"),
            (6, "é ü " * 6 + "é", "x"), (7, "a b " * 5, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(df).collect()]
    assert sorted(got) == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 200_000, 1)], "la"), (4, [(0, 200_000, 1)], "la"),
                           (5, [(0, 16, 2)], "La la"), (6, [(0, 13, 2)], "é ü"), (7, [], "a b a b a b a b a b")]
    assert periodic_runs(df.limit(0)).count() == 0


def test_long_periods():
    rng = np.random.default_rng(3)
    part = rng.integers(0, 2 ** 63, 300_000).astype(np.uint64)
    value = np.concatenate([part[:7], part, part[:-1], part[:5]])
    value[:7] += np.uint64(1)
    value[-5:] += np.uint64(1)
    first = np.array([0, len(value)])
    # Two periods less one word are no run; with the word that is missing they are.
    assert find_runs(value, first).tolist() == []
    value[-5] = part[-1]
    assert find_runs(value, first).tolist() == [[7, 7 + 600_000, 300_000]]
