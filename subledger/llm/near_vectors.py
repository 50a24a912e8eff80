"""Near-duplicate embeddings by counting collisions of projections.

Vectors are compared within their label. Each of many random projections
puts the vectors in an order; a window around a vector's own value catches
most vectors that are as near as asked, and few others. A pair that shares
at least ``least_count`` windows is verified by its cosine. Width and count
are set so that a pair just at the threshold passes with a chance of 0.9995.

Counting over all pairs of a large label would grow with its square. Vectors
are therefore counted within cells: the signs of a few more projections, as
many as keep a cell near ``CELL_ROWS`` vectors, in as many repeated tables as
keep the chance to miss a pair at the threshold under ``MISSED``. A pair
counts in the first table where it shares a cell. Equal vectors count as
one, and a crowded cell is dealt out to several tasks.

Defined results: vectors that are null, zero, or hold null or non-finite
components, and vectors without a label, link with nothing; vectors of
different lengths never link; repeated rows link with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.runs import runs
from subledger.operators.components import connected_components
from subledger.sources.interim import materialize

PROJECTIONS = 32
CELL_ROWS = 512
MISSED = 0.0005
COMPARED_AT_ONCE = 4096
KEY = ["label", "size", "high", "low"]


def window(cosine: float) -> tuple[float, int]:
    """Half-width of a window and the least number of shared windows."""
    spread = math.sqrt(2 - 2 * cosine)
    inside = math.erf(2 / math.sqrt(2))  # the window reaches two standard deviations of a pair at the threshold
    chance, count = 0.0, PROJECTIONS + 1
    while chance < 0.9995:
        count -= 1
        chance += math.comb(PROJECTIONS, count) * inside ** count * (1 - inside) ** (PROJECTIONS - count)
    return 2 * spread, count


def tables_for(bits: int, cosine: float) -> int:
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if same >= 1 else math.ceil(math.log(MISSED) / math.log(1 - same))


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([size, seed]).standard_normal((size, count))


def _cells(cosine: float):
    """One row for each vector and table, with the vector's cells in all."""
    def run(batches):
        for batch in batches:
            for rows in runs([batch], ["size", "bits"]):
                size, bits = rows.column("size")[0].as_py(), rows.column("bits")[0].as_py()
                tables = tables_for(bits, cosine)
                x = rows.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, size)
                signs = (x @ _directions(size, max(1, bits * tables), 1) > 0)[:, :bits * tables].reshape(len(x), tables, bits)
                cells = (signs * (1 << np.arange(bits))).sum(axis=2) if bits else np.zeros((len(x), 1), np.int64)
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(c).combine_chunks() for c in ("label", "vec_id", "copies", "embedding")]
                        + [pa.array([size] * len(x), pa.int32()), pa.array([t] * len(x), pa.int32()), pa.array(cells[:, t].astype(np.int64)),
                           pa.array(list(cells.astype(np.int64)), pa.list_(pa.int64()))],
                        ["label", "vec_id", "copies", "embedding", "size", "table", "cell", "cells"])
    return run


def _spanning(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index that each of n nodes reaches over the links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _count(cosine: float):
    half, least = window(cosine)

    def run(batches):
        for rows in runs(batches, ["label", "size", "table", "cell", "part"]):
            table, part, parts, size = (rows.column(c)[0].as_py() for c in ("table", "part", "parts", "size"))
            ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
            n = len(ids)
            x = rows.column("embedding").combine_chunks().flatten().to_numpy().reshape(n, size).astype(np.float64)
            x = x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))
            cells = rows.column("cells").combine_chunks().flatten().to_numpy().reshape(n, -1)
            place = x @ _directions(size, PROJECTIONS, 0)
            order = np.argsort(place, axis=0)
            rank = np.argsort(order, axis=0)
            mine = np.arange(part, n, parts)
            for at in range(0, len(mine), step := max(1, 4_000_000 // n)):
                i = mine[at:at + step]
                shared = np.zeros((len(i), n), np.int8)
                for p in range(PROJECTIONS):
                    line = place[order[:, p], p]
                    low = np.searchsorted(line, place[i, p] - half, "left")[:, None]
                    high = np.searchsorted(line, place[i, p] + half, "right")[:, None]
                    shared += (rank[:, p] >= low) & (rank[:, p] < high)
                left, right = np.nonzero(shared >= least)
                left = i[left]
                new = (left != right) & ~(cells[left, :table] == cells[right, :table]).any(axis=1)
                left, right = left[new], right[new]
                near = np.concatenate([np.zeros(0, bool)] + [np.einsum("ij,ij->i", x[left[k:k + 100_000]], x[right[k:k + 100_000]]) >= cosine
                                                             for k in range(0, len(left), 100_000)])
                left, right = left[near], right[near]
                links = np.bincount(left, weights=copies[right], minlength=n).astype(np.int64)
                root = _spanning(n, left, right)
                told = np.flatnonzero((links > 0) | (root != np.arange(n)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(links[told]), pa.array(ids[root[told]])],
                                                 ["vec_id", "links", "other"])
    return run


def vector_components(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links (other vectors of the label at ``cosine`` or above),
    component_id (smallest vec_id reachable) and kept for every row."""
    whole = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                   " and exists(embedding, x -> x != 0)")
    rows = embeddings.select("vec_id", "label", "embedding").select("vec_id", F.when(whole, F.struct(
        F.col("label").cast("long").alias("label"), F.size("embedding").alias("size"), F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.reverse("embedding")).alias("low"))).alias("k"), F.col("embedding").cast("array<double>").alias("embedding"))
    classes = materialize(rows.where("k is not null").groupBy(*[F.col(f"k.{c}").alias(c) for c in KEY]).agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    bits = classes.groupBy("label", "size").agg(
        F.expr(f"cast(greatest(0, ceil(log2(count(1) / {CELL_ROWS}))) as int)").alias("bits"))
    spread = classes.join(bits, ["label", "size"]).select("label", "vec_id", "copies", "embedding", "size", "bits")
    cells = materialize(spread.mapInArrow(_cells(cosine), "label long, vec_id long, copies long, embedding array<double>, size int, "
                                                          "table int, cell long, cells array<long>"), "vector-cells")
    cell = ["label", "size", "table", "cell"]
    crowd = cells.groupBy(*cell).agg(F.expr(f"cast(ceil(count(1) / {COMPARED_AT_ONCE}) as int)").alias("parts"))
    dealt = (cells.join(crowd, cell).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .repartition(*cell, "part").sortWithinPartitions(*cell, "part", "vec_id"))
    found = materialize(dealt.mapInArrow(_count(cosine), "vec_id long, links long, other long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = connected_components(found, "vec_id", "other").withColumnRenamed("node", "vec_id")
    known = (classes.join(links, "vec_id", "left").join(reached, "vec_id", "left").select(
        F.struct(*KEY).alias("k"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")))
    return rows.select("vec_id", "k").join(known, "k", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.expr("vec_id <=> component_id"))
