"""Keep documents of readable text, learnt from heuristic labellers.

Labellers vote on every document: share of symbols, of capitals, of repeated
and of lone-symbol words, variety of words, and length. The votes' pattern
counts over all documents give each pattern's probability of being good
text; these probabilities are the labels of a linear scorer over hashed word
shapes, which is fitted on at most ``SAMPLE_ROWS`` documents, those of the
smallest hashes. The scorer then decides on every document.

Defined results: a null text, or one without words, is rejected; equal texts
get equal scores; an empty table stays empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.llm.weak_labels import fit_votes
from subledger.llm.words import Words, mix, pieces, words
from subledger.sources.interim import materialize

SAMPLE_ROWS = 4000
BUCKETS = 1024
_CLASS = np.full(256, 4, np.uint8)  # symbols
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[128:] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[ord(c) for c in ".,;:'\"()?-"]] = 3
_CLASS[[32, *range(9, 14)]] = 5

# Each labeller: the share it looks at, up to which it votes good, and from which it votes bad.
LABELLERS = (("symbols", 0.03, 0.10), ("capitals", 0.15, 0.50), ("repeats", 0.05, 0.20), ("lone_symbols", 0.02, 0.10),
             ("sameness", 0.60, 0.80))
FEW_WORDS = 5


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def _shares(found: Words) -> dict[str, np.ndarray]:
    kind, n = _CLASS[found.data], np.maximum(np.diff(found.first), 1)
    inner = np.ones(len(found.hash), bool)
    inner[found.first[:-1][found.first[:-1] < len(inner)]] = False
    again = np.zeros(len(found.hash), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & inner[1:]
    alone = (found.end - found.start == 1) & (kind[found.start] == 4)
    distinct = np.array([len(np.unique(found.hash[a:b])) for a, b in zip(found.first[:-1], found.first[1:])], float)
    written = np.maximum(_per_row(kind < 5, found.offsets), 1)
    letters = np.maximum(_per_row(kind < 2, found.offsets), 1)
    return {"symbols": _per_row(kind == 4, found.offsets) / written, "capitals": _per_row(kind == 1, found.offsets) / letters,
            "repeats": _per_row(again, found.first) / n, "lone_symbols": _per_row(alone, found.first) / n,
            # Long texts repeat common words, so the variety expected falls with the root of the length.
            "sameness": 1 - np.minimum(1, distinct / np.minimum(n, 8 * np.sqrt(n)))}


def _votes(batches):
    for batch in (p for b in batches for p in pieces(b)):
        found = words(batch.column("text"))
        shares, n = _shares(found), np.diff(found.first)
        votes = [np.where(n == 0, -1, np.where(shares[name] <= good, 1, np.where(shares[name] >= bad, 0, -1)))
                 for name, good, bad in LABELLERS] + [np.where(n < FEW_WORDS, 0, -1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.stack(votes, 1).tolist(), pa.list_(pa.int32())),
                                          pa.array(n > 0)], ["doc_id", "votes", "written"])


def _buckets(found: Words) -> np.ndarray:
    """Hashed shape of each word: its ends, its length, whether it repeats
    the word before, and the shape of that word's end."""
    kind = _CLASS[found.data]
    head, tail = kind[found.start].astype(np.uint64), kind[found.end - 1].astype(np.uint64)
    size = np.minimum(found.end - found.start, 24).astype(np.uint64) // np.uint64(3)
    again, before = np.zeros(len(head), np.uint64), np.zeros(len(head), np.uint64)
    again[1:], before[1:] = found.hash[1:] == found.hash[:-1], tail[:-1]
    return (mix((((head * np.uint64(8) + tail) * np.uint64(16) + size) * np.uint64(2) + again) * np.uint64(8) + before)
            % np.uint64(BUCKETS)).astype(np.int64)


def _vectors(batches):
    for batch in (p for b in batches for p in pieces(b)):
        found = words(batch.column("text"))
        bucket, first = _buckets(found), found.first
        # Counts are packed, four bytes each: the sample goes to the driver.
        rows = [np.bincount(bucket[a:b], minlength=BUCKETS).astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("good")], ["shapes", "good"])


def _fit(shapes: list[bytes], good: np.ndarray, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of probabilities on the roots of the buckets'
    shares, by accelerated gradient steps."""
    x = np.ones((len(shapes), BUCKETS + 1))
    for row, packed in zip(x, shapes):
        counts = np.frombuffer(packed, np.int32)
        row[:-1] = np.sqrt(counts / max(1, counts.sum()))
    w = look = np.zeros(x.shape[1])
    rate = 4 / max(1e-9, np.einsum("ij,ij->i", x, x).max())
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ look, -50, 50)))
        new = look - rate * (x.T @ (p - good) / len(x) + decay * look)
        look, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def _score(weights: np.ndarray, bias: float, floor: float, name: str):
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            found = words(batch.column("text"))
            bucket, first = _buckets(found), found.first
            score = np.array([np.sqrt(np.bincount(bucket[a:b], minlength=BUCKETS) / max(1, b - a)) @ weights + bias
                              for a, b in zip(first[:-1], first[1:])])
            score = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
            keep = pa.array((np.diff(first) > 0) & (score >= floor))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name]).filter(keep)
    return run


def good_documents(documents: DataFrame, floor: float = 0.5, name: str = "quality") -> DataFrame:
    """The documents that read as text, with their score as the column ``name``
    (one of that name is replaced)."""
    documents = documents.drop(name)
    texts = documents.select("doc_id", "text")
    votes = materialize(texts.mapInArrow(_votes, "doc_id long, votes array<int>, written boolean"), "quality-votes").where("written")
    patterns = {tuple(r.votes): r.n for r in votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    truth = fit_votes(patterns)
    if not truth:
        return documents.where("false").withColumn(name, F.lit(0.0))
    labels = documents.sparkSession.createDataFrame([(list(v), p) for v, p in truth.items()], "votes array<int>, good double")
    sample = votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).join(F.broadcast(labels), "votes")
    rows = (texts.join(F.broadcast(sample.select("doc_id", "good")), "doc_id")
            .mapInArrow(_vectors, "shapes binary, good double").limit(2 * SAMPLE_ROWS).toArrow())
    shapes, good = (rows.column(c).to_pylist() for c in ("shapes", "good"))
    weights, bias = _fit(shapes, np.array(good)) if shapes else (np.zeros(BUCKETS), 1.0)
    schema = T.StructType([*documents.schema, T.StructField(name, T.DoubleType())])
    return documents.mapInArrow(_score(weights, bias, floor, name), schema)
