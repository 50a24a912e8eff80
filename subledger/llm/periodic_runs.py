"""Find stretches of a text that repeat with a period, and collapse them.

A run is a stretch of words in which words ``period`` apart are equal, at
least two periods and ``min_words`` long, that no neighbouring word extends.
Each run is told once, with its smallest period.

At every scale the texts are cut into blocks of 2, 4, 8, ... words, and each
block is looked for in the window that follows it, at the distances of that
scale. The squared differences of the words' residues are summed for all
distances at once by a number-theoretic transform, whose sums are exact; they
are 0 wherever the block occurs again. Any run holds such a block with its
next occurrence one period later, so the distances found are extended both
ways by hash to whole runs.

A transform is a product of small matrices of whole numbers below 2**53, so
it runs as floating-point matrix products without rounding. Texts of a batch
are searched together, in chunks of bounded size. Documents are not shuffled.

Defined results: a null text, or one without words, has no runs and collapses
to an empty text; equal texts have equal runs; upper and lower case differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subledger.llm.words import CASED, Words, pieces, words

PRIME = 7 * 2 ** 20 + 1  # has roots of unity of every power of two up to 2**20
GENERATOR = 3
MATRIX = 64  # longest transform that is a single product
LONGEST = 1 << 20  # longest transform
CHUNK = 1 << 15  # numbers transformed at a time, unless one transform is longer
HASH_PRIMES = (2 ** 31 - 1, 2 ** 31 - 19)
RUNS = "array<struct<start: long, length: long, period: long>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """Remainders by PRIME, between -PRIME and 2 * PRIME."""
    whole = x * (1 / PRIME)
    np.floor(whole, out=whole)
    whole *= PRIME
    return np.subtract(x, whole, out=whole)


@cache
def _powers(size: int, rows: int, inverse: bool) -> np.ndarray:
    """root ** (i * j) for i < rows and j < size / rows, or for a square of
    ``size`` where ``rows`` equals it; ``root`` is of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    line = np.ones(size, np.uint64)
    done = 1
    while done < size:
        line[done:2 * done] = line[:done] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    columns = size if rows == size else size // rows
    return line[np.outer(np.arange(rows), np.arange(columns)) % size].astype(np.float64)


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; the inverse one is not
    divided by the length."""
    size = x.shape[-1]
    if size <= MATRIX:
        return _reduced(x @ _powers(size, size, inverse))
    parts = x.reshape(*x.shape[:-1], MATRIX, size // MATRIX)
    first = _reduced(np.swapaxes(np.swapaxes(parts, -1, -2) @ _powers(MATRIX, MATRIX, inverse), -1, -2))
    rest = transform(_reduced(first * _powers(size, MATRIX, inverse)), inverse)
    return np.swapaxes(rest, -1, -2).reshape(x.shape)


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """(block length, least and greatest distance) up to half of ``longest``."""
    size, low, high = 2, 1, 6
    while 2 * low <= longest:
        yield size, low, min(high, longest // 2)
        size, low, high = 2 * size, high + 1, 2 * high + 2


def _repeats(value: np.ndarray, last: np.ndarray, size: int, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block start, distance) of every block of ``size`` words that occurs
    again ``low`` to ``high`` words later in its text, of which ``last`` gives
    the end at each word. Very long blocks are looked for by their beginning."""
    seed = min(size, LONGEST // 4)
    width = max(8, 4 * seed)
    lags = width - seed + 1
    starts = np.arange(0, len(value) - size + 1, size)
    starts = starts[starts + low + size <= last[starts]]
    padded = np.concatenate([value, np.zeros(high + width, np.float64)])
    squares = np.concatenate([[0], np.cumsum(_reduced(padded * padded))])
    squares = squares[seed:] - squares[:-seed]
    view = np.lib.stride_tricks.sliding_window_view
    windows = view(padded, width)
    # The inverse transform multiplies by ``width``; products are wanted twice.
    doubled = _reduced(padded * (2 * pow(width, -1, PRIME) % PRIME))
    blocks = view(doubled, seed)
    for at in range(0, len(starts), max(1, CHUNK // width)):
        own = starts[at:at + max(1, CHUNK // width)]
        block = np.zeros((len(own), width))
        block[:, -np.arange(seed)] = blocks[own]  # turned round, so that products are correlations
        block = transform(block)
        for first in range(low, high + 1, lags):
            count = min(lags, high + 1 - first)
            products = transform(_reduced(block * transform(windows[own + first])), inverse=True)[:, :count]
            difference = _reduced(squares[own][:, None] + view(squares, count)[own + first] - products)
            row, lag = np.nonzero((difference == 0) | (difference == PRIME))
            inside = own[row] + first + lag + seed <= last[own[row]]
            yield own[row[inside]], first + lag[inside]


class Sequence:
    """Prefix hashes of a sequence, to compare stretches of any length."""

    def __init__(self, value: np.ndarray):
        self.sums, self.scale = [], []
        for prime in HASH_PRIMES:
            p, up, done = np.uint64(prime), np.ones(len(value) + 1, np.uint64), 1
            while done < len(up):
                up[done:2 * done] = up[:len(up[done:2 * done])] * np.uint64(pow(1_000_003, done, prime)) % p
                done *= 2
            self.sums.append(np.concatenate([[np.uint64(0)], np.cumsum(value % p * up[:-1] % p)]))
            self.scale.append(up)

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` equal those from ``b`` >= a."""
        same = np.ones(len(a), bool)
        for prime, sums, scale in zip(HASH_PRIMES, self.sums, self.scale):
            p = np.uint64(prime)
            same &= (sums[a + n] - sums[a]) % p * scale[b - a] % p == (sums[b + n] - sums[b]) % p
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, are equal after (or before, if
        ``back``) the places ``a`` and ``b``."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.equal(a - shift, b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(value: np.ndarray, first: np.ndarray, min_words: int = 12) -> np.ndarray:
    """(start, end, period) of all runs, sorted, in sequences of 64-bit words;
    sequence r takes the places first[r] to first[r + 1]."""
    if min_words < 5:
        raise ValueError("runs of fewer than 5 words can't be found")
    size = np.diff(first)
    last, begin = np.repeat(first[1:], size), np.repeat(first[:-1], size)
    residues = (value % np.uint64(PRIME)).astype(np.float64)
    sequence, found = None, [np.zeros((0, 3), np.int64)]
    for block, low, high in _scales(int(size.max(initial=0))):
        pairs = list(_repeats(residues, last, block, low, high))
        at, distance = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
        # Neighbouring blocks with one distance lie in one stretch: the first will do.
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(distance) != 0) | (np.diff(at) != block)
        at, distance = at[fresh], distance[fresh]
        if not len(at):
            continue
        sequence = sequence or Sequence(value)
        end = at + distance + sequence.reach(at, at + distance, last[at] - at - distance, back=False)
        start = at - sequence.reach(at, at + distance, at - begin[at], back=True)
        long = end - start >= np.maximum(min_words, 2 * distance)
        found.append(np.stack([start, end, distance], axis=1)[long])
    runs = np.concatenate(found)
    # A run also repeats with every multiple of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    once = np.ones(len(runs), bool)
    once[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[once]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(found: Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words of a run after its first period; one space
    parts the others."""
    change = np.zeros(len(found.hash) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    row = np.searchsorted(found.first, kept, "right") - 1
    edge = np.zeros(len(found.data) + 1, np.int8)
    edge[found.start[kept]] += 1
    edge[found.end[kept]] -= 1
    keep, data = np.cumsum(edge[:-1], dtype=np.int8).astype(bool), found.data.copy()
    gaps = found.end[kept[:-1]][row[1:] == row[:-1]]
    keep[gaps], data[gaps] = True, 32
    offsets = np.concatenate([[0], np.cumsum(keep)])[found.offsets].astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[keep]))
    return texts.cast(pa.string())


def _search(min_words: int):
    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            found = words(batch.column("text"), values=CASED)
            runs = find_runs(found.hash, found.first, min_words)
            ends = np.searchsorted(runs[:, 0], found.first).astype(np.int32)
            start = runs[:, 0] - found.first[np.searchsorted(found.first, runs[:, 0], "right") - 1]
            listed = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                                ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), listed), _collapsed(found, runs)],
                ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``, the text with each run cut to one period."""
    return documents.select("doc_id", "text").mapInArrow(_search(min_words), f"doc_id long, runs {RUNS}, collapsed string")
