"""Exact Jaccard join of documents on their word shingles.

Two sets with a Jaccard similarity of at least ``t`` differ in at most
(1 - t) / (1 + t) of their summed sizes. Sizes are cut into bands; for each
band, and for each border between two, the hash domain is cut into groups of
three parts, more than half as many groups as shingles that two joinable sets
can differ in. So in at least one group they differ by at most one shingle,
and two of its parts hold the same shingles in both. Every two parts of a
group give a signature, the sum of their shingles, and documents that share a
signature are candidates.

Documents with equal sets count as one. Within a signature every set is
first compared with the smallest one and with the one before it; after those
links are known, sets that share a signature but lie in different components
are compared with each other. A group of thousands of near copies therefore
costs comparisons in proportion to its size, and no link between components
is lost. Candidates pass a parity sketch (which never rejects a joinable
pair) before their shingles are compared.

Defined results: a text without words, an empty or null text has no
shingles and links with nothing; repeated rows link with each other; a null
``doc_id`` keeps its row and never names a component if another id can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.runs import runs
from subledger.llm.words import mix, pieces, shingles, words
from subledger.operators.components import connected_components
from subledger.sources.interim import materialize


# Least and most bits of the sketch that travels with each set into its
# signatures, and how many sets of one signature make a block.
SHORT_BITS = 2048, 16384
COMPARED_AT_ONCE = 4096
HELD_PAIRS = 1_000_000


def _size_groups(n: int, t: float) -> list[tuple[int, int]]:
    """(group, most differing shingles) for each group that a set of n
    shingles takes part in: its band [2^i, 2^(i+1)), and the border between
    two bands if a partner may lie across it."""
    i = n.bit_length() - 1
    ratio, low, high = (1 - t) / (1 + t), 1 << i, 2 << i
    groups = [(2 * i + 1, int(ratio * 2 * (high - 1) + 1e-9))]
    for border, g in ((low, 2 * i), (high, 2 * i + 2)):
        if border * t <= n <= border / t:
            groups.append((g, int(ratio * (border + border / t) + 1e-9)))
    return groups


def signatures(own: np.ndarray, t: float) -> np.ndarray:
    """Signatures of one set, given as sorted distinct 64-bit hashes.

    Two parts without shingles give no signature as long as a joinable partner
    must agree in others too; sets with so many empty parts that this isn't
    certain give those as well."""
    out = []
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(own + np.uint64(77)))])
    for group, most in _size_groups(len(own), t):
        groups = (most + most // 8) // 2 + 1
        edges = np.arange(3 * groups + 1, dtype=np.float64) * (2.0 ** 64 / (3 * groups))
        cut = np.concatenate([[0], np.searchsorted(own, edges[1:-1].astype(np.uint64)), [len(own)]])
        sums = (total[cut[1:]] - total[cut[:-1]]).reshape(-1, 3)
        filled = (np.diff(cut) > 0).reshape(-1, 3)
        # The sum of two parts, named after the third.
        pairs = mix(sums.sum(axis=1, keepdims=True) - sums + mix(np.arange(3 * groups, dtype=np.uint64) + np.uint64(group << 32)).reshape(-1, 3))
        some = filled.sum(axis=1, keepdims=True) > filled
        # So many shingles must differ before no two filled parts, or a filled and an empty one, agree.
        certain = np.minimum(filled.sum(axis=1), 2).sum() > most
        out.append(pairs[some] if certain else pairs.ravel())
    return np.concatenate(out)


def parity(own: np.ndarray, most_bits: int = 1 << 40) -> np.ndarray:
    """Bits that count the shingles by their low bits, modulo two, with at
    least four bits a shingle: two sets differ in at least as many shingles
    as their sketches differ in bits."""
    bits = min(most_bits, 64 << (len(own) // 16).bit_length())
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _short_bits(n: int) -> int:
    """About a bit a shingle: unrelated sets then differ in half the bits,
    twice as many as joinable ones may. With far fewer, all long sets that
    share a signature would pass."""
    return min(max(SHORT_BITS[0], 1 << n.bit_length()), SHORT_BITS[1])


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    found, first = shingles(words(batch.column("text")), size)
    for r in range(batch.num_rows):
        yield r, np.unique(found[first[r]:first[r + 1]])


def _class_of(own: np.ndarray) -> int:
    """One 64-bit name for a set."""
    both = mix(own) * np.uint64(3) + mix(own ^ np.uint64(0x5DEECE66D))
    return int(mix(both.sum(keepdims=True) + np.uint64(len(own))).astype(np.int64)[0])


def _profile(size: int):
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            sets = [own for _, own in _sets(batch, size)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([parity(s) for s in sets], pa.list_(pa.int64())),
                pa.array([parity(s, _short_bits(len(s))) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch", "short"])
    return run


def _sign(size: int, t: float):
    def run(batches):
        seen = set()  # sets of this task: a copy adds nothing
        for batch in (p for b in batches for p in pieces(b)):
            ids, signs = [], []
            for _, own in _sets(batch, size):
                if len(own) and (name := _class_of(own)) not in seen:
                    seen.add(name)
                    ids.append(name)
                    signs.append(signatures(own, t))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signs).astype(np.int64)),
                     pa.array(np.repeat(np.array(ids, np.int64), [len(s) for s in signs]))], ["signature", "set_id"])
    return run


def _read_sets(size: int):
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            sets = [own.astype(np.int64) for _, own in _sets(batch, size)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["set_id", "shingles"])
    return run


def _may_join(a: str, b: str, t: float) -> Column:
    """Whether sizes and sketches allow the similarity."""
    return F.expr(f"""
        least({a}.n, {b}.n) >= {t} * greatest({a}.n, {b}.n) - 1e-6 AND
        aggregate(zip_with(
            if(size({a}.sketch) > size({b}.sketch), {_fold(a)}, {a}.sketch),
            if(size({b}.sketch) > size({a}.sketch), {_fold(b)}, {b}.sketch),
            (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x) <= {(1 - t) / (1 + t)} * ({a}.n + {b}.n) + 1e-6""")


def _across(t: float):
    """Pairs of sets in one signature and different components that their
    sizes and short sketches allow. The sets of a signature lie in blocks, and
    each two blocks are compared by themselves. Two sets often share many
    signatures, so a task holds pairs back to tell each once."""
    def run(batches):
        held = np.zeros((0, 2), np.int64)
        for rows in runs(batches, ["signature", "low", "high"]):
            low, high = (rows.column(c)[0].as_py() for c in ("low", "high"))
            block = rows.column("block").to_numpy()
            ids, component, n = (rows.column(c).to_numpy() for c in ("set_id", "component", "n"))
            sketches = rows.column("short").combine_chunks()
            length, flat = sketches.value_lengths().to_numpy(), sketches.flatten().to_numpy().view(np.uint64)
            start, width = np.cumsum(length) - length, int(length.min())
            bits = np.empty((len(n), width), np.uint64)
            for k in np.unique(length):
                own = np.flatnonzero(length == k)
                bits[own] = np.bitwise_xor.reduce(flat[start[own][:, None] + np.arange(k)].reshape(len(own), -1, width), axis=1)
            mine, j = np.flatnonzero(block == low), np.flatnonzero(block == high)
            for at in range(0, len(mine), step := max(1, 2_000_000 // (max(1, len(j)) * width))):
                i = mine[at:at + step, None]
                apart = np.bitwise_count(bits[i] ^ bits[j][None]).sum(axis=2, dtype=np.int64)
                other = component[i] < component[j] if low == high else component[i] != component[j]
                left, right = np.nonzero(other & (apart <= (1 - t) / (1 + t) * (n[i] + n[j]) + 1e-6)
                                         & (np.minimum(n[i], n[j]) >= t * np.maximum(n[i], n[j]) - 1e-6))
                left, right = i[left, 0], j[right]
                left, right = np.where(component[left] < component[right], (left, right), (right, left))
                held = np.concatenate([held, np.stack([ids[left], ids[right]], axis=1)])
                if len(held) > HELD_PAIRS:
                    held = _distinct(held)
                    if len(held) > HELD_PAIRS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(held[:, 0]), pa.array(held[:, 1])], ["a", "b"])
                        held = held[:0]
        held = _distinct(held)
        yield pa.RecordBatch.from_arrays([pa.array(held[:, 0]), pa.array(held[:, 1])], ["a", "b"])
    return run


def _distinct(pairs: np.ndarray) -> np.ndarray:
    return np.unique(np.ascontiguousarray(pairs).view("i8,i8")).view(np.int64).reshape(-1, 2)


def _fold(side: str) -> str:
    """The sketch at half its bits."""
    half = f"cast(size({side}.sketch) / 2 as int)"
    return f"zip_with(slice({side}.sketch, 1, {half}), slice({side}.sketch, {half} + 1, {half}), (x, y) -> x ^ y)"


def _verified(pairs: DataFrame, classes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets whose similarity is at least ``percent``."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(classes, "set_id")
    texts = (documents.select("doc_id", "text").join(wanted.select("set_id", "doc_id"), "doc_id")
             .select("set_id", "text").dropDuplicates(["set_id"]))
    sets = materialize(texts.mapInArrow(_read_sets(size), "set_id long, shingles array<long>"), "shingle-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"))


def shingle_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable
    over links of at least ``percent`` / 100 similarity) for every row."""
    t = percent / 100
    texts = documents.select("doc_id", "text")
    profile = materialize(texts.mapInArrow(
        _profile(size), "doc_id long, n_shingles long, set_id long, sketch array<long>, short array<long>"), "shingle-profile")
    classes = materialize(
        profile.where("set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
             F.first("short").alias("short")),
        "shingle-classes")
    signed = texts.mapInArrow(_sign(size, t), "signature long, set_id long")
    order = Window.partitionBy("signature").orderBy("set_id")
    shared = materialize(
        signed.select("signature", "set_id", F.min("set_id").over(order).alias("least"), F.lag("set_id").over(order).alias("before"))
        .where("set_id != least and set_id != before"), "shingle-signatures")

    def allowed(pairs: DataFrame) -> DataFrame:
        sides = {x: classes.select(F.col("set_id").alias(x), F.struct("n", "sketch").alias(f"of_{x}")) for x in "ab"}
        return materialize(pairs.join(sides["a"], "a").join(sides["b"], "b")
                           .where(_may_join("of_a", "of_b", t)).select("a", "b"), "shingle-pairs")

    near = shared.select(F.col("set_id").alias("b"), F.explode(F.array("least", "before")).alias("a")).distinct()
    first = materialize(_verified(allowed(near), classes, documents, size, percent), "shingle-links")
    members = (shared.select("signature", "set_id")
               .join(connected_components(first).withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    # Signatures with the same sets, all of them compared with the least one already, count once.
    open_ = (members.groupBy("signature")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("sets"),
                  F.expr("bit_xor(xxhash64(set_id))").alias("all_sets"))
             .where("low != high").groupBy("sets", "all_sets").agg(F.min("signature").alias("signature"))
             .withColumn("parts", F.ceil(F.col("sets") / COMPARED_AT_ONCE).cast("long")))
    rest = (members.join(open_.select("signature", "parts"), "signature").join(classes.select("set_id", "n", "short"), "set_id")
            .withColumn("block", F.pmod("set_id", "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "parts")
            .repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high", "set_id"))
    across = materialize(rest.mapInArrow(_across(t), "a long, b long").distinct(), "shingle-pairs")
    second = _verified(allowed(across), classes, documents, size, percent)
    names = classes.select("set_id", F.col("doc_id").alias("least_id"))
    links = (first.union(second).join(names.withColumnsRenamed({"set_id": "a", "least_id": "id_a"}), "a")
             .join(names.withColumnsRenamed({"set_id": "b", "least_id": "id_b"}), "b"))
    reached = connected_components(links, "id_a", "id_b").withColumnRenamed("node", "least_id")
    return (profile.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
            .join(reached, "least_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "least_id", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that a group of near copies holds besides
    its smallest doc_id. Rows that repeat both doc_id and text stay once; a
    null doc_id stays."""
    found = shingle_components(documents, size, percent)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    again = found.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    again = materialize(again, "shingle-repeated")
    kept = documents.join(copies, "doc_id", "left_anti")
    if again.isEmpty():
        return kept.select(documents.columns)
    return (kept.join(again, "doc_id", "left_anti")
            .unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(documents.columns))
