"""Alignment, licence notices and shared passages, with texts made up for the tests."""

import random

import numpy as np

from subledger.llm import passages
from subledger.llm.alignment import align
from subledger.llm.licenses import NOTICES, license_notices
from subledger.llm.passages import GAP_COST, SEED_WORDS, chains, shared_passages
from subledger.sources.interim import materialize


def test_alignment_rises_and_equals_on_distinct_words():
    rng = random.Random(1)
    for _ in range(200):
        a = rng.sample(range(60), 30)
        b = [w for w in a if rng.random() > 0.2] + [99]
        pairs = align(a, b)
        assert [a[i] for i, _ in pairs] == [b[j] for _, j in pairs] == b[:-1]
    noisy = align([1, 1, 2, 3, 1], [1, 2, 1, 3, 1, 1])
    assert all(x < y for x, y in zip(noisy, noisy[1:])) and all(p[1] < q[1] for p, q in zip(noisy, noisy[1:]))
    assert align([], [1]) == []


def test_best_chain_equals_trying_all_predecessors():
    rng = np.random.default_rng(2)
    for _ in range(200):
        x, y = np.sort(rng.integers(0, 60, 12)), rng.integers(0, 60, 12)
        score = []
        for i in range(12):
            score.append(SEED_WORDS + max([0.0] + [score[j] - GAP_COST * (x[i] - x[j] + y[i] - y[j]) for j in range(i) if x[j] < x[i] and y[j] < y[i]]))
        a, b, c, d, n = chains(x, y)[0]
        assert abs(max(score) - (SEED_WORDS * n - GAP_COST * (b - a + d - c))) < 1e-9


def test_notices(spark):
    fill = " some other words of the text under the version " * 30
    rows = [(i, fill + text + fill) for i, text in enumerate(NOTICES.values())]
    rows += [(10, " ".join(f"{w.upper()}!!" for w in NOTICES["Apache-2.0"].split())), (11, None), (12, ""), (13, fill),
             (14, f"{NOTICES['MIT']} x {NOTICES['MIT']}")]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted([*enumerate(NOTICES), (10, "Apache-2.0"), (14, "MIT"), (14, "MIT")])


def _licenses(spark, texts):
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[r.license for r in found if r.doc_id == i] for i in range(len(texts))]


def test_notices_of_neighbouring_licences(spark):
    texts = {  # made up for the test
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"], "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-XX 4.0": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"]}
    assert _licenses(spark, list(texts)) == list(texts.values())


def test_whole_licence_texts_and_reserved_rights(spark):
    gpl = NOTICES["GPL-3.0-text"].split("END OF TERMS")[0]
    texts = {NOTICES["BSD-2-Clause-text"]: ["BSD-2-Clause-text"], gpl: ["GPL-3.0-text"],
             gpl.replace("GNU GENERAL", "GNU AFFERO GENERAL"): [],  # made up for the test
             "Copyright 2020 A. Nobody. All rights reserved.": ["all-rights-reserved"]}
    assert _licenses(spark, list(texts)) == list(texts.values())


def test_passages(spark):
    rng = random.Random(3)
    word = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    shared = [word(70) for _ in range(4)]
    docs, holds = [], {}
    for i in range(120):
        text = word(rng.choice([0, 20, 150, 600]))
        if i % 3 == 0:
            k = rng.randrange(4)
            copy = list(shared[k])
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(70)] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = copy
            holds[i] = k
        elif i % 3 == 1:
            text += shared[0][:25]  # too short to count
        docs.append((i, " ".join(text), "k"))
    df = spark.createDataFrame(docs + [(500, None, "k"), (None, "x", "k")], "doc_id long, text string, seed string").repartition(6)
    got = shared_passages(df).collect()
    assert all(holds[r.doc_id] == holds[r.other_doc_id] for r in got)
    assert {r.doc_id for r in got} | {r.other_doc_id for r in got} == set(holds)
    assert len({r.doc_id for r in got}) == len(holds) - 4
    assert shared_passages(df.limit(0)).count() == 0


def test_passage_whose_parts_recur_alone(spark):
    rng = random.Random(8)
    word = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    parts = [word(35), word(35)]
    texts = [word(40) + parts[0] + parts[1] + word(40), word(60) + parts[0] + word(60), word(60) + parts[1] + word(60),
             word(30) + parts[0] + parts[1] + word(30)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [tuple(r) for r in shared_passages(df).collect()] == [(3, 30, 100, 0, 40, 110, 70)]


def test_passages_that_repeat_a_line_or_word(spark):
    rng = random.Random(9)
    word = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    loops = [word(20) * 3, word(20) * 20, ["same"] * 90]
    texts = [word(40) + loop + word(40) for loop in loops] + [word(70) + loop + word(30) for loop in loops]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sorted(tuple(r) for r in shared_passages(df).collect())
    assert got == [(i + 3, 70, 70 + len(loop), i, 40, 40 + len(loop), len(loop)) for i, loop in enumerate(loops)]


def test_changed_passage_whose_parts_recur_alone(spark):
    rng = random.Random(10)
    word = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    parts = [word(24) for _ in range(4)]
    # Made up for the test: the first and last text differ in one word between
    # the parts, and other texts between them hold each part alone.
    texts = [word(40) + sum((p + [f"first{i}"] for i, p in enumerate(parts)), []) + word(40)]
    texts += [word(60) + p + word(60) for p in parts for _ in range(3)]
    texts += [word(30) + sum((p + [f"last{i}"] for i, p in enumerate(parts)), []) + word(30)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [tuple(r) for r in shared_passages(df).collect()] == [(13, 30, 129, 0, 40, 139, 96)]


def test_near_copies_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(11)
    text = [f"v{rng.randrange(5000)}" for _ in range(150)]
    # Made up for the test: copies of one text, each with a tenth of its words changed.
    copies = [(i, " ".join(f"x{rng.randrange(5000)}" if rng.random() < 0.1 else w for w in text)) for i in range(150)]
    looked_at = []

    def kept(rows, job):
        out = materialize(rows, job)
        if job == "passage-chains":
            looked_at.append(out.count())
        return out

    monkeypatch.setattr(passages, "materialize", kept)
    got = shared_passages(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in got}) >= 147
    assert sum(looked_at) < 10 * len(copies)
