"""Vote combination on votes with known truth, and held-out accuracy on labelled documents."""

import random

from subledger.llm.quality import good_documents
from subledger.llm.weak_labels import fit_votes


def test_unreliable_labellers_count_less():
    rng = random.Random(4)
    accuracy, counts, truth = (0.95, 0.9, 0.85, 0.52, 0.5), {}, []
    for _ in range(20_000):
        good = rng.random() < 0.7
        votes = tuple(-1 if rng.random() < 0.3 else int(good == (rng.random() < a)) for a in accuracy)
        counts[votes] = counts.get(votes, 0) + 1
        truth.append((votes, good))
    fitted = fit_votes(counts)
    right = sum((fitted[v] >= 0.5) == g for v, g in truth) / len(truth)
    majority = sum((v.count(1) >= v.count(0)) == g for v, g in truth) / len(truth)
    assert right > majority + 0.02 and right > 0.9
    assert fit_votes({}) == {}


def test_accuracy_on_labelled_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    kept = good_documents(docs)
    assert kept.columns == [*docs.columns, "quality"]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert sum(i in ids for i, q in labels.items() if q == 1) >= 0.99 * sum(labels.values())
    assert sum(i not in ids for i, q in labels.items() if q == 0) >= 0.9 * sum(q == 0 for q in labels.values())


def test_odd_rows(spark):
    rows = [(1, None, 0.1), (2, "", 0.1), (None, "plain words that say something useful here", 0.1), (3, " \n", 0.1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    assert {r.doc_id for r in good_documents(df).collect()} <= {None}
    assert good_documents(df.limit(0)).count() == 0
