"""Near words and forms against comparing every pair."""

import random
from collections import Counter

import pytest

from subledger.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[cut + 1:] == b[cut + 1:] if len(a) == len(b) else a[cut:] == b[cut + 1:] and len(b) == len(a) + 1)


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize("group_words", [2048, 3])
def test_equals_comparing_every_pair(spark, monkeypatch, group_words):
    monkeypatch.setattr(spellings, "GROUP_WORDS", group_words)
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.choice([5, 6, 7]))) for _ in range(500)}
    words |= {"internation" + "".join(rng.choices("aeiou", k=rng.choice([2, 3]))) for _ in range(140)} | {"y" * 3000, "y" * 3001, "y" * 2999 + "z"}
    counts = {w: int(rng.paretovariate(0.7)) % 900 + 3 for w in sorted(words)}
    rows = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(counts.items())]
    out = spellings.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(map(tuple, out.collect())) == expected(counts)


def test_odd_rows(spark):
    # Made up: null and empty texts, repeated rows, capitals, marks between letters, and a column named like a result.
    rows = [(1, None, "x"), (2, "", "x"), (3, "Colour-COLOUR colour2colour ÉCOLES école's écoles", "x"), (4, "color colors colo", "x")] + [(4, "color colors colo", "x")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {tuple(r) for r in spellings.spelling_variants(df, min_count=2).collect()}
    assert got == expected(Counter({"colour": 4, "color": 3, "colors": 3}))
    assert spellings.spelling_variants(df.limit(0)).count() == 0
