"""Find passages of benchmark items in documents, with some words changed.

An item counts as found where at least ``PASSAGE_WORDS`` words of it, or the
whole item if it is shorter, stand in a document with at least ``similarity``
of the words equal and in order; words may be replaced, added or left out.
Seeds are hashes of a few words at fixed distances: each mask names the
positions that count and skips the others, so a seed survives another word at
a skipped position. Seeds of the documents are looked up among those of the
benchmark, and where enough of one item lie close together, the item is
aligned with the text around them.

Every passage holds enough seeds if changed words are replaced ones, and also
wherever four of its words stay together. Only if three or more words are
added or left out so evenly that no four stay together is it missed.

The benchmark travels to the tasks in blocks of at most ``BLOCK_CHARS``
characters, one pass over the documents for each block, whose result is
written before the next begins; so a larger benchmark takes longer but no more
memory. Documents are not shuffled.

Case doesn't count in any script: texts are compared after full Unicode case
folding.

Defined results: a null or empty text, document or item, matches nothing; an
item of which a word is a greater share than may change is found only whole.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.alignment import align
from subledger.llm.words import Words, mix, pieces, words
from subledger.sources.interim import materialize

PASSAGE_WORDS = 13
# For the longest stretch of words that surely stays together in a passage:
# the masks of that width, as the positions that count.
MASKS = {4: ((0, 1, 3), (0, 2, 3)), 3: ((0, 2),), 2: ((0, 1),), 1: ((0,),)}
BLOCK_CHARS = 16_000_000
FILTER_BITS = 22


def folded(texts: pa.Array) -> pa.Array:
    """The texts without differences of case."""
    return pa.array([t if t is None or t.isascii() else t.casefold() for t in texts.to_pylist()], texts.type)


def _seeds(value: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Seed at every position where the whole mask fits."""
    n = max(0, len(value) - mask[-1])
    total = np.full(n, sum(1 << k for k in mask), np.uint64)
    for j, offset in enumerate(mask):
        total += value[offset:offset + n] * np.uint64(2 * j * 0x2545F4914F6CDD1D % (1 << 64) | 1)
    return mix(total)


def _least(size: int, similarity: float) -> tuple[int, int, int]:
    """For an item of ``size`` words: the equal words that a passage needs,
    the width of its masks, and how many seeds lie in such a passage."""
    least = math.ceil(similarity * min(size, PASSAGE_WORDS) - 1e-9)
    # Words equal, and the stretches that the changes part them into.
    cases = [(n, min(int(n / similarity - n + 1e-9) + 1, n)) for n in range(least, min(size, least + 20) + 1)]
    width = min(max(MASKS), -(-cases[0][0] // cases[0][1]))
    seeds = []
    for n, parts in cases:
        short, longer = divmod(n, parts)  # as even as can be: ``longer`` stretches have one word more
        seeds.append(len(MASKS[width]) * (longer * max(0, short + 2 - width) + (parts - longer) * max(0, short + 1 - width)))
    return least, width, min(n for n in seeds if n)


def _longest(pairs: np.ndarray, similarity: float) -> np.ndarray:
    """The most neighbouring pairs of an alignment that make up at least
    ``similarity`` of the words they span."""
    columns = np.concatenate([[0], np.cumsum(np.diff(pairs, axis=0).max(axis=1))])
    over = np.arange(len(pairs)) - similarity * columns
    lowest = np.minimum.accumulate(over)
    begin = np.searchsorted(-lowest, -(over + 1 - similarity + 1e-9))
    end = int(np.argmax(np.arange(len(pairs)) - begin))
    return pairs[begin[end]:end + 1]


class SeedIndex:
    """Seeds of the benchmark items, sorted, with a bit filter before them."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        found = words(folded(pa.array([text for _, text in items], pa.string())))
        self.similarity = similarity
        self.ids = [i for i, _ in items]
        self.items = [found.hash[found.first[r]:found.first[r + 1]] for r in range(len(items))]
        self.least, width, self.hits = np.array([_least(len(w), similarity) if len(w) else (1, 0, 1) for w in self.items], np.int64).reshape(-1, 3).T
        self.length = np.array([len(w) for w in self.items], np.int64)
        self.masks = [mask for n in sorted(set(width.tolist()) - {0}) for mask in MASKS[n]]
        made = [(k, _seeds(own, mask)) for k, (own, n) in enumerate(zip(self.items, width.tolist())) for mask in MASKS.get(n, ())]
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        seeds = join([m for _, m in made], np.uint64)
        item, at = join([np.full(len(m), k) for k, m in made], np.int64), join([np.arange(len(m)) for _, m in made], np.int64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.at = seeds[order], item[order], at[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, found: Words) -> np.ndarray:
        """(row, item, word position of the item's start) of every seed that
        has enough others of its item near it."""
        out = [np.zeros((0, 5), np.int64)]
        for number, mask in enumerate(self.masks):
            seeds = _seeds(found.hash, mask)
            place = np.flatnonzero(self.known[seeds >> np.uint64(64 - FILTER_BITS)])
            row = np.searchsorted(found.first, place, "right") - 1
            inside = place + mask[-1] < found.first[row + 1]
            place, row = place[inside], row[inside]
            low = np.searchsorted(self.seeds, seeds[place], "left")
            count = np.searchsorted(self.seeds, seeds[place], "right") - low
            which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(place, count)
            out.append(np.stack([np.repeat(row, count), self.item[which], at, np.full(len(at), number), at - self.at[which]], axis=1))
        hits = np.concatenate(out)
        # One seed of the text may match several places of an item.
        hits = hits[np.lexsort(hits.T[::-1])]
        fresh = np.ones(len(hits), bool)
        fresh[1:] = (hits[1:, :4] != hits[:-1, :4]).any(axis=1)
        row, item, at, _ = hits[fresh, :4].T
        reach = (self.length[item] / self.similarity).astype(np.int64) + 1
        group = np.cumsum(np.concatenate([[0], (np.diff(row) != 0) | (np.diff(item) != 0)])[:len(row)])
        width = len(found.hash) + int(reach.max(initial=0)) + 1
        key = group * width + at
        near = np.searchsorted(key, key + reach, "right") - np.arange(len(key)) >= self.hits[item]
        # A seed counts if it lies within reach of one that opens such a place.
        opens = key[near]
        last = np.searchsorted(opens, key, "right") - 1
        good = (last >= 0) & (key - opens[np.maximum(last, 0)] <= reach) if len(opens) else np.zeros(len(key), bool)
        return np.unique(hits[good[np.cumsum(fresh) - 1]][:, [0, 1, 4]], axis=0)

    def _passage(self, own: np.ndarray, text: np.ndarray, start: int) -> np.ndarray:
        """Best passage of an item that would begin at ``start`` of the text:
        pairs of word positions."""
        low, high = max(start, 0), min(start + len(own), len(text))
        same = np.flatnonzero(own[low - start:high - start] == text[low:high]) + low
        slack = int(len(own) * (1 / self.similarity - 1)) + 1
        low, high = max(start - slack, 0), min(start + len(own) + slack, len(text))
        moved = np.array(align(own.tolist(), text[low:high].tolist()), np.int64).reshape(-1, 2) + [0, low]
        return max((_longest(p, self.similarity) for p in (np.stack([same - start, same], axis=1), moved) if len(p)), key=len)

    def overlaps(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, first word, end word, equal words) of each passage
        found; those of one item don't overlap."""
        found = words(folded(batch.column("text")))
        passages: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for row, k, start in self.candidates(found).tolist():
            first = int(found.first[row])
            pairs = self._passage(self.items[k], found.hash[first:found.first[row + 1]], start - first)
            if len(pairs) >= self.least[k]:
                passages.setdefault((row, k), []).append((-len(pairs), int(pairs[0, 1]), int(pairs[-1, 1]) + 1))
        for (row, k), places in passages.items():
            taken: list[tuple[int, int]] = []
            for equal, low, high in sorted(set(places)):
                at = bisect_left(taken, (low, high))
                if (at == 0 or taken[at - 1][1] <= low) and (at == len(taken) or taken[at][0] >= high):
                    taken.insert(at, (low, high))
                    yield row, self.ids[k], low, high, -equal


def _indexes(benchmark: DataFrame, similarity: float) -> Iterator[tuple[SeedIndex, bool]]:
    """The benchmark in blocks of bounded size, and whether each is the last."""
    items = benchmark.where("length(text) > 0").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS)
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        yield SeedIndex([tuple(r) for r in part.collect()], similarity), b == blocks - 1


def _scan(index: SeedIndex) -> Callable:
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            rows = [(batch.column("doc_id")[r].as_py(), *rest) for r, *rest in index.overlaps(batch)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "start_word", "end_word", "equal_words"])
    return run


def _clean(index: SeedIndex) -> Callable:
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, *_ in index.overlaps(batch)]] = False
            yield batch.filter(pa.array(keep))
    return run


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each place where a document holds a passage of a benchmark item:
    doc_id, item_id, start_word, end_word (exclusive) and equal_words."""
    schema = "doc_id long, item_id long, start_word long, end_word long, equal_words long"
    out = documents.sparkSession.createDataFrame([], schema)
    for index, last in _indexes(benchmark, similarity):
        found = documents.select("doc_id", "text").mapInArrow(_scan(index), schema)
        out = out.union(found if last else materialize(found, "benchmark-overlaps"))
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents, all columns kept, that hold no passage of a benchmark item."""
    for index, last in _indexes(benchmark, similarity):
        clean = documents.mapInArrow(_clean(index), documents.schema)
        documents = clean if last else materialize(clean, "without-benchmark")
    return documents
