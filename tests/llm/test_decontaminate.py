"""Seeded search for benchmark items against sliding every item over every text."""

import random

from subledger.llm.decontaminate import benchmark_overlaps, without_benchmark


def made_up(rng, n):
    return [f"t{rng.randrange(3000)}" for _ in range(n)]


def test_finds_items_with_replaced_words(spark):
    rng = random.Random(11)
    items = [made_up(rng, n) for n in (3, 9, 16, 30, 59)] + [[], None]
    docs = []
    for i in range(80):
        text = made_up(rng, rng.choice([0, 5, 80, 400]))
        if i % 2:
            item = list(items[rng.randrange(5)])
            for _ in range(len(item) * rng.choice([0, 1, 2]) // 12):
                item[rng.randrange(len(item))] = "replaced"
            at = rng.randrange(len(text) + 1)
            text[at:at] = item
        docs.append(text)
    docs[6] = None
    planted = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if text and item
               and any(sum(a == b for a, b in zip(text[k:k + len(item)], item)) >= 0.8 * len(item) for k in range(len(text)))}
    join = lambda x: None if x is None else " ".join(x)
    d = spark.createDataFrame([(i, join(t), i) for i, t in enumerate(docs)], "doc_id long, text string, item_id long")
    b = spark.createDataFrame([(i, join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(d, b).collect()}
    assert len(planted) > 30 and found == planted
    kept = without_benchmark(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == set(range(80)) - {x for x, _ in planted}


def test_case_of_accented_letters(spark):
    item = "Él leyó ñandú über Straße más città čaj élan žena"  # made up for the test
    d = spark.createDataFrame([(1, f"x {item.upper()} y"), (2, "ÉL LEYÓ")], "doc_id long, text string")
    b = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlaps(d, b).collect()] == [(1, 7, 1, 11, 10)]
    assert [r.doc_id for r in without_benchmark(d, b).collect()] == [2]


def test_finds_parts_and_changed_lengths(spark):
    rng = random.Random(5)
    long, middle, short = made_up(rng, 59), made_up(rng, 16), made_up(rng, 7)
    fill = lambda: made_up(rng, 50)
    texts = [fill() + long[10:50] + fill(), fill() + middle[:8] + ["added"] + middle[8:] + fill(), fill() + middle[:8] + middle[9:],
             short[:3] + ["other"] + short[4:] + fill(), fill() + long[:9] + fill(), fill() + short[:3] + fill()]
    d = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((long, middle, short))], "item_id long, text string")
    assert sorted(tuple(r) for r in benchmark_overlaps(d, b).collect()) == [
        (0, 0, 50, 90, 40), (1, 1, 50, 67, 16), (2, 1, 50, 65, 15), (3, 2, 0, 7, 6)]
    assert sorted(r.doc_id for r in without_benchmark(d, b).collect()) == [4, 5]


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(d, b).count() == 0 and without_benchmark(d, b).count() == 1
    full = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_overlaps(d.limit(0), full).count() == 0


def has_passage(text, item, least=11, similarity=0.8):
    """Whether some stretch of the item stands in the text with enough equal words, at one offset."""
    for offset in range(-len(item), len(text)):
        pairs = [k for k in range(len(item)) if 0 <= k + offset < len(text) and item[k] == text[k + offset]]
        if any(j - i + 1 >= least and j - i + 1 >= similarity * (pairs[j] - pairs[i] + 1) for i in range(len(pairs)) for j in range(i, len(pairs))):
            return True
    return False


def test_quoted_parts_equal_trying_every_offset(spark):
    rng = random.Random(21)
    items = [made_up(rng, n) for n in (15, 26, 59)]
    docs = []
    for _ in range(240):
        item = rng.choice(items)
        part = item[(at := rng.randrange(len(item) - 9)):at + rng.randrange(10, 40)]
        for k in range(len(part)):
            if rng.random() < 0.17:
                part[k] = "replaced"
        docs.append(made_up(rng, 30) + part + made_up(rng, 30))
    d = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    want = {(i, k) for i, t in enumerate(docs) for k, item in enumerate(items) if has_passage(t, item)}
    assert 60 < len(want) < 200 and {(r.doc_id, r.item_id) for r in benchmark_overlaps(d, b).collect()} == want


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("subledger.llm.decontaminate.BLOCK_CHARS", 100)
    rng = random.Random(2)
    items = [made_up(rng, 20) for _ in range(6)]
    rows = [(i, " ".join(made_up(rng, 9) + items[i % 6])) for i in range(12)] + [(12, " ".join(made_up(rng, 2000))), (0, " ".join(items[0]))]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(d, b).collect()) == sorted([(i, i % 6) for i in range(12)] + [(0, 0)])
    assert [r.doc_id for r in without_benchmark(d, b).collect()] == [12]
