"""Passages that documents share, some words changed, by collinear chaining.

Of every ``SPAN`` neighbouring word runs the one with the smallest hash is a
seed, so texts that share a stretch also share its seeds. A seed links each
document to the one before it that has the same seed: links grow with the
documents, not with the square of those that share a line. Where all seeds
of ``least_words`` words recur elsewhere, the whole stretch is linked in the
same way, so a passage is found though its parts recur alone, or though it
repeats one line or word. Seeds outside the passages found so far are then
looked up two at a time, some way apart but at most twice ``least_words``, so
a common line alone links nothing: first in the last document that holds both,
which is enough for most near copies, and what is still outside then in all
documents before. Only where many documents share two such seeds, and a seed
stays outside, do these links grow with the square of their number. The matches of
two documents are chained in the order of both, at a cost for gaps; a
Fenwick tree gives the best chain that a match can extend. The words under a
chain are then aligned, and what stays similar over ``least_words`` is a
passage.

Seeds are range-partitioned by seed and document, so a line that a third of
all documents hold is spread over many tasks. Defined results: null and
empty texts have no passages; rows that repeat a doc_id count as one
document; a passage that a document repeats is found at its first place; a
passage that several earlier documents hold is reported with one of them at least.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.alignment import align
from subledger.llm.runs import runs
from subledger.llm.words import Words, mix, pieces, shingles, words
from subledger.sources.interim import materialize

SEED_WORDS = 6
SPAN = 8
GAP_COST = 0.1  # for each word that a chain skips, in either text
REACH = SEED_WORDS / GAP_COST  # a chain's step skips fewer words, both texts together
MARGIN = 16  # words around a chain that the alignment sees


def _chosen(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of all word runs, first of each row, which of them are seeds)."""
    runs_of, first = shingles(found, SEED_WORDS)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, len(runs_of) - SPAN + 1)
    low = runs_of[:n].copy()
    for j in range(1, SPAN):
        np.minimum(low, runs_of[j:j + n], out=low)
    inside = row[:n] == row[SPAN - 1:SPAN - 1 + n]
    chosen = np.zeros(len(runs_of), bool)
    for j in range(SPAN):
        chosen[j:j + n] |= inside & (runs_of[j:j + n] == low)
    return runs_of, first, np.flatnonzero(chosen)


def _rows(hashes: np.ndarray, doc_id: pa.Array, at: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), doc_id, pa.array(at.astype(np.int32))], ["seed", "doc_id", "at"])


def _seeds(batches):
    """Seeds of each text, each at its first place."""
    for batch in (p for b in batches for p in pieces(b)):
        found, first, at = _chosen(words(batch.column("text")))
        bounds = np.searchsorted(at, first)
        keep = [at[a:b][np.unique(found[at[a:b]], return_index=True)[1]] for a, b in zip(bounds[:-1], bounds[1:])]
        at = np.concatenate(keep) if keep else at
        row = np.searchsorted(first, at, "right") - 1
        yield _rows(found[at], batch.column("doc_id").take(pa.array(row)), at - first[row])


def _stretches(least_words: int):
    """Every run of ``least_words`` words whose seeds are all in ``held``.
    Seeds near its ends depend on the words around it and don't count."""
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            text = words(batch.column("text"))
            found, first, at = _chosen(text)
            bounds = np.searchsorted(at, first)
            alone = np.zeros(len(text.hash) + 1, np.int64)
            for r, held in enumerate(batch.column("held")):
                own = at[bounds[r]:bounds[r + 1]]
                own = own[~np.isin(found[own].astype(np.int64), held.values.to_numpy())]
                alone[own - first[r] + text.first[r] + 1] = 1
            total = np.cumsum(alone)
            whole, start = shingles(text, least_words)
            row = np.repeat(np.arange(batch.num_rows), np.diff(start))
            place = np.arange(len(whole)) - start[row]
            low = text.first[row] + place
            fits = low + least_words <= text.first[row + 1]
            high = np.minimum(low + max(SPAN - 1, least_words - SEED_WORDS - SPAN + 2), len(text.hash))
            fits &= total[high] == total[np.minimum(low + SPAN - 1, high)]
            yield _rows(whole[fits], batch.column("doc_id").take(pa.array(row[fits])), place[fits])
    return run


def _before(batches):
    """Link the places of each seed in a document, in turn, to its places in
    the document before it. The first places of the first and the last
    document of a partition come out once more, with ``edge`` set, to be linked across partitions.
    ``more`` says that documents further back may hold the seed too."""
    def batch_of(seed, doc, at, other, other_at, more, edge):
        return pa.RecordBatch.from_arrays(
            [pa.array(seed, pa.int64()), pa.array(doc, pa.int64()), pa.array(at, pa.int32()), pa.array(other, pa.int64()),
             pa.array(other_at, pa.int32()), pa.array(more), pa.array(np.full(len(seed), edge))],
            ["seed", "doc_id", "at", "other_id", "other_at", "more", "edge"])

    def link(rows, skip):
        """Links of the rows from ``skip`` on, and where each document begins."""
        seed, doc, at = rows
        start = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])]))
        group = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(seed))))
        other = np.arange(len(seed)) - start[group] + start[np.maximum(group - 1, 0)]
        linked = np.flatnonzero((group > 0) & (other < start[group]) & (seed[np.minimum(other, len(seed) - 1)] == seed))
        linked = linked[linked >= skip]
        # What lies before the first document here is in another partition.
        more = (group[linked] < 2) | (seed[start[np.maximum(group[linked] - 2, 0)]] == seed[linked])
        return batch_of(seed[linked], doc[linked], at[linked], doc[other[linked]], at[other[linked]], more, False), start

    held, done, last = None, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in ("seed", "doc_id", "at")]
        if last is None:
            yield batch_of(*(x[:1] for x in rows), [None], [None], [True], True)
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        out, start = link(held, done)
        yield out
        last = [x[start[-1]:start[-1] + 1] for x in held]
        # The last document may go on in the next batch; it needs the two before it.
        keep = start[-3] if len(start) > 2 else 0
        done, held = len(held[0]) - keep, [x[keep:] for x in held]
    if last is not None:
        yield batch_of(*last, [None], [None], [True], True)


def _linked(rows: DataFrame, job: str) -> DataFrame:
    """seed, doc_id, at, other_id, other_at, more: each seed with the document before."""
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    linked = materialize(
        rows.repartitionByRange(parts, "seed", "doc_id").sortWithinPartitions("seed", "doc_id", "at")
        .mapInArrow(_before, "seed long, doc_id long, at int, other_id long, other_at int, more boolean, edge boolean"), job)
    # Two rows for each partition.
    edge = Window.orderBy("seed", "doc_id", "at")
    across = linked.where("edge").select("seed", "doc_id", "at", *[
        F.when(F.lag("seed").over(edge) == F.col("seed"), F.lag(c).over(edge)).alias(f"other_{n}") for c, n in (("doc_id", "id"), ("at", "at"))], "more")
    return linked.where("not edge").drop("edge").union(across.where("other_id != doc_id"))


def _documents(batches):
    """Tables of whole documents, from rows sorted by document."""
    held = None
    for batch in batches:
        held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        doc = held.column("doc_id").to_numpy()
        last = int(np.searchsorted(doc, doc[-1])) if len(doc) else 0
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None and len(held):
        yield held


def _spans(low: int, high: int):
    """Pairs of seeds that lie ``low`` to ``high`` words apart in a document.
    Rows with ``until`` are passages already found. From the first seed to the
    second there must be one outside these, and one that has ``more`` documents.

    A ``direct`` span is of use only as a single step of a chain: any chain
    through a seed outside that takes more steps holds another, shorter span."""
    def run(batches):
        for rows in _documents(batches):
            doc, at, seed, more, until = (rows.column(c).to_numpy() for c in ("doc_id", "at", "seed", "more", "until"))
            base = np.cumsum(np.concatenate([[0], np.diff(doc) != 0])) << 32
            found = np.maximum.accumulate(np.where(until > 0, base + until, 0))
            own = until == 0
            doc, at, seed, place = doc[own], at[own], seed[own], (base + at)[own]
            left = np.concatenate([[0], np.cumsum(found[own] < place + SEED_WORDS)])
            further = np.concatenate([[0], np.cumsum(more[own])])
            begin, end = np.searchsorted(place, place + low), np.searchsorted(place, place + high, "right")
            here = np.arange(len(place))
            count = np.where((left[end] > left[here]) & (further[end] > further[here]), end - begin, 0)
            a = np.repeat(here, count)
            b = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            wanted = (left[b + 1] > left[a]) & (further[b + 1] > further[a])
            a, b = a[wanted], b[wanted]
            # The last seed less than ``low`` words after the first, and the first one less than that before the second.
            after, ahead = begin[a] - 1, np.searchsorted(place, place[b] - low, "right")
            outside = np.diff(left)[b] > 0
            direct = ~((after > a) & (place[b] - place[after] < REACH - 1)
                       | outside & (ahead < b) & (place[ahead] - place[a] < REACH - 1))
            span = mix(mix(seed[a].astype(np.uint64)) + seed[b].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (span.astype(np.int64), doc[a], at[a], at[b], seed[a], seed[b], direct)],
                                             ["span", "doc_id", "at", "to", "seed", "to_seed", "direct"])
    return run


def _further_back(texts: DataFrame, linked: DataFrame, found: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Passages under seeds outside those found, with any earlier document that
    holds two of these seeds as far apart as a chain needs: first with the
    last such document, then, for what is still outside, with all of them."""
    def spans(rows, low, high):
        return rows.repartition("doc_id").sortWithinPartitions("doc_id", "at", F.desc("until")).mapInArrow(
            _spans(low, high), "span long, doc_id long, at int, to int, seed long, to_seed long, direct boolean")

    low, high = max(1, least_words - SEED_WORDS - 2 * SPAN), 2 * least_words

    def outside(found):
        return spans(linked.select("doc_id", "at", "seed", "more", F.lit(0).alias("until")).union(found.select(
            "doc_id", F.col("start_word").cast("int"), F.lit(0).cast("long"), F.lit(False), F.col("end_word").cast("int"))), low, high).where(
            F.expr("not direct") | (F.col("to") - F.col("at") < REACH - 1))

    wanted = materialize(outside(found), "passage-spans")
    seeds = wanted.select("seed").union(wanted.select("to_seed")).distinct()
    holders = linked.join(seeds, "seed", "left_semi")
    holders = materialize(holders.select("doc_id", "at", "seed").union(holders.select("other_id", "other_at", "seed")).distinct(), "passage-seed-holders")
    earlier = materialize(
        spans(holders.select("*", F.lit(True).alias("more"), F.lit(0).alias("until")), int(low * similarity), int(high / similarity))
        .join(wanted.select("span").distinct(), "span", "left_semi"), "passage-span-holders")
    last = _linked(earlier.select(F.col("span").alias("seed"), "doc_id", "at"), "passage-span-links")
    theirs = holders.select("seed", F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"))

    def passages(pairs):
        """Passages of pairs of documents, under all seeds that both hold."""
        matches = pairs.select("doc_id", "other_id").distinct().join(holders, "doc_id").join(theirs, ["other_id", "seed"])
        return _aligned(texts, matches.select("doc_id", "at", "other_id", "other_at", F.lit(False).alias("whole")), least_words, similarity)

    near = passages(last.join(wanted.select(F.col("span").alias("seed"), "doc_id"), ["seed", "doc_id"], "left_semi"))
    left = materialize(outside(found.union(near)).join(last.where("more").select(F.col("seed").alias("span"), "doc_id"), ["span", "doc_id"], "left_semi"), "passage-spans-left")
    return near.union(passages(left.join(earlier.select("span", F.col("doc_id").alias("other_id"), (F.col("to") - F.col("at")).alias("other_words")), "span")
                               .where("other_id < doc_id").where(F.expr("not direct") | (F.col("to") - F.col("at") + F.col("other_words") < REACH))))


def _along(x: np.ndarray, y: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Matches of seed length, side by side, under matches of ``size`` words."""
    order = np.lexsort((x, x - y))
    x, shift = x[order], (x - y)[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(x) > size)]))
    ends = np.append(new[1:], len(x)) - 1
    at = [np.append(np.arange(a, b, SEED_WORDS), b) for a, b in zip(x[new].tolist(), (x[ends] + size - SEED_WORDS).tolist())]
    return np.concatenate(at), np.concatenate([a - d for a, d in zip(at, shift[new].tolist())])


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Best disjoint chains of matches (x, y), sorted by x: (first x, last x,
    first y, last y, matches). A chain rises in both."""
    order = {v: i + 1 for i, v in enumerate(sorted(set(y.tolist())))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(order) + 1)
    score, before, waiting = [], [], []
    xs, ys = x.tolist(), y.tolist()
    for i, (a, b) in enumerate(zip(xs, ys)):
        while waiting and xs[waiting[0]] < a:  # a chain may not use one place twice
            j = waiting.pop(0)
            at, entry = order[ys[j]], (score[j] + GAP_COST * (xs[j] + ys[j]), j)
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
        at, best = order[b] - 1, (-1e18, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (a + b)
        score.append(SEED_WORDS + max(0.0, gained))
        before.append(best[1] if gained > 0 else -1)
        waiting.append(i)
    used, out = [False] * len(xs), []
    for end in sorted(range(len(xs)), key=lambda i: -score[i]):
        i, n = end, 0
        while i >= 0 and not used[i]:
            used[i], n, start, i = True, n + 1, i, before[i]
        if n:
            out.append((xs[start], xs[end], ys[start], ys[end], n))
    return out


def _chain(least_words: int):
    def run(batches):
        for rows in runs(batches, ["doc_id", "other_id"]):
            if len(rows) < 2 and not rows.column("whole")[0].as_py():
                continue
            x, y, whole = (np.asarray(rows.column(c)) for c in ("at", "other_at", "whole"))
            if whole.any():
                more = _along(x[whole], y[whole], least_words)
                x, y = np.unique(np.stack([np.concatenate([a[~whole], b]) for a, b in zip((x, y), more)], axis=1), axis=0).T
            out = [c for c in chains(x, y) if c[4] > 1 and c[1] - c[0] + SEED_WORDS + 2 * SPAN >= least_words]
            if out:
                a, b, c, d, _ = map(np.array, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(k).combine_chunks()[:1].take(pa.array(np.zeros(len(out), int))) for k in ("doc_id", "other_id")]
                    + [pa.array(v.astype(np.int32)) for v in (a, b + SEED_WORDS, c, d + SEED_WORDS)],
                    ["doc_id", "other_id", "start", "end", "other_start", "other_end"])
    return run


def _cut(batches):
    """Word hashes under the wanted stretches of each text."""
    for batch in (p for b in batches for p in pieces(b)):
        found = words(batch.column("text"))
        chain, side, start, cut = [], [], [], []
        for r, wanted in enumerate(batch.column("wanted").to_pylist()):
            low, high = int(found.first[r]), int(found.first[r + 1])
            for w in wanted:
                at = max(0, w["start"] - MARGIN)
                chain.append(w["chain"])
                side.append(w["side"])
                start.append(at)
                cut.append(found.hash[low + at:min(high, low + w["end"] + MARGIN)].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(chain, pa.int64()), pa.array(side, pa.int32()), pa.array(start, pa.int32()),
                                          pa.array(cut, pa.list_(pa.int64()))], ["chain", "side", "start", "words"])


def _align(least_words: int, similarity: float):
    def run(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                # Loops have no words that occur once: they are compared in step.
                shift = r["x"] - r["start"] - (r["y"] - r["other_start"])
                here, there = r["words"][max(0, shift):], r["other_words"][max(0, -shift):]
                step = [(i + max(0, shift), i + max(0, -shift)) for i, (a, b) in enumerate(zip(here, there)) if a == b]
                pairs = max(align(r["words"], r["other_words"]), step, key=len)
                # Drop pairs at the ends that stand alone in the margins.
                while len(pairs) > 1 and pairs[1][0] - pairs[0][0] > SEED_WORDS:
                    pairs = pairs[1:]
                while len(pairs) > 1 and pairs[-1][0] - pairs[-2][0] > SEED_WORDS:
                    pairs = pairs[:-1]
                if not pairs:
                    continue
                (a, b), (c, d) = pairs[0], pairs[-1]
                if len(pairs) >= max(similarity * max(c - a + 1, d - b + 1), similarity * least_words) and c - a + 1 >= least_words:
                    rows.append((r["doc_id"], r["start"] + a, r["start"] + c + 1, r["other_id"], r["other_start"] + b,
                                 r["other_start"] + d + 1, len(pairs)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PASSAGE)
    return run


PASSAGE = ["doc_id", "start_word", "end_word", "other_doc_id", "other_start_word", "other_end_word", "equal_words"]


def _aligned(texts: DataFrame, matches: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Passages under the chains of the matches."""
    found = matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "at", "other_at").mapInArrow(
        _chain(least_words), "doc_id long, other_id long, start int, end int, other_start int, other_end int")
    found = materialize(found.withColumn("chain", F.monotonically_increasing_id()), "passage-chains")
    wanted = found.select("doc_id", F.struct("chain", F.lit(0).alias("side"), "start", "end").alias("w")).union(
        found.select("other_id", F.struct("chain", F.lit(1).alias("side"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))))
    # Texts without a chain need not be shuffled where the ids of the others are few.
    chained = found.select("doc_id").union(found.select("other_id")).distinct()
    texts = texts.join(chained, "doc_id", "left_semi").join(wanted.groupBy("doc_id").agg(F.collect_list("w").alias("wanted")), "doc_id")
    cut = materialize(texts.select("text", "wanted").mapInArrow(_cut, "chain long, side int, start int, words array<long>"), "passage-words")
    left = cut.where("side = 0").select("chain", "start", "words").dropDuplicates(["chain"])
    right = cut.where("side = 1").select("chain", F.col("start").alias("other_start"), F.col("words").alias("other_words")).dropDuplicates(["chain"])
    pairs = found.select("chain", "doc_id", "other_id", F.col("start").alias("x"), F.col("other_start").alias("y")).join(left, "chain").join(right, "chain")
    return materialize(pairs.mapInArrow(_align(least_words, similarity), ", ".join(f"{c} long" for c in PASSAGE)), "passages")


def shared_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Stretches of at least ``least_words`` words that a document shares
    with an earlier one, at least ``similarity`` of the words in place."""
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    linked = _linked(texts.mapInArrow(_seeds, "seed long, doc_id long, at int"), "passage-seeds")
    held = linked.select("doc_id", "seed").union(linked.select("other_id", "seed")).groupBy("doc_id").agg(F.collect_set("seed").alias("held"))
    stretches = texts.join(held, "doc_id").select("doc_id", "text", "held").mapInArrow(_stretches(least_words), "seed long, doc_id long, at int")
    whole = _linked(stretches, "passage-stretches")
    columns = ["doc_id", "at", "other_id", "other_at"]
    matches = linked.select(*columns, F.lit(False).alias("whole")).union(whole.select(*columns, F.lit(True)))
    found = _aligned(texts, matches, least_words, similarity)
    more = _further_back(texts, linked, found, least_words, similarity)
    # Of these, only what reaches beyond the passages of the document so far.
    before = Window.partitionBy("doc_id").orderBy("start_word", F.desc("end_word"), "late", F.desc("other_doc_id"), "other_start_word").rowsBetween(
        Window.unboundedPreceding, -1)
    return found.union(found.join(more, "doc_id", "left_semi").withColumn("late", F.lit(False)).union(more.withColumn("late", F.lit(True)))
                       .withColumn("reached", F.max("end_word").over(before)).where("late and (reached is null or reached < end_word)").select(*PASSAGE))
