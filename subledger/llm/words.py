"""Words of Arrow text columns as NumPy arrays.

A word is a run of bytes other than the space and the bytes 9 to 13; A-Z
count as a-z. Words are hashed to 64 bits straight from the column's UTF-8
buffer: no Python string is made per word, and a batch is cut into pieces
of bounded size first, so memory doesn't follow the length of the texts in
a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = np.atleast_1d(np.asarray(x, np.uint64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CASED = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)  # what each byte adds to a hash
_BYTE = CASED[_LOWER]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        base = 0xD6E8FEB86659FD93
        size = 1 << int(n - 1).bit_length() if n > 1 else 1
        for name, value in (("up", base), ("down", pow(base, -1, 1 << 64))):
            steps = np.full(size, np.uint64(value))
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of some rows: row r has words first[r] to first[r + 1]."""

    hash: np.ndarray
    start: np.ndarray  # byte positions in data
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # byte positions of the rows


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; null rows are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


LETTERS_ONLY = np.ones(256, bool)  # everything but letters and digits parts words
LETTERS_ONLY[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def words(texts: pa.Array, between: np.ndarray = _SPACE, values: np.ndarray = _BYTE) -> Words:
    """Words of every row; ``between`` marks the bytes that part words, and
    with ``CASED`` as ``values`` capitals differ from small letters."""
    data, offsets = buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets)
    inside = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    opens[rows] = inside[rows]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    value = mix((total[end] - total[start]) * down[start])
    return Words(value, start, end, np.searchsorted(start, offsets), data, offsets)


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``PIECE_BYTES`` together;
    a single longer text is a slice of its own."""
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): hashes of every run of ``size`` words of each row, in
    order; a row of fewer words has its whole sequence as its only one."""
    n = np.diff(found.first)
    total = np.zeros(max(0, len(found.hash) - size + 1), np.uint64)
    for j in range(size):
        total += found.hash[j:j + len(total)] * np.uint64(2 * j * 0x2545F4914F6CDD1D % (1 << 64) | 1)
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(found.first[:-1] - first[:-1], count) + np.arange(first[-1])
    out = np.zeros(first[-1], np.uint64)
    full = np.repeat(n >= size, count)
    out[full] = mix(total[at[full]])
    for r in np.flatnonzero((n > 0) & (n < size)):
        own = found.hash[found.first[r]:found.first[r + 1]]
        out[first[r]] = mix((own * np.arange(1, 2 * len(own), 2, dtype=np.uint64)).sum(dtype=np.uint64)
                            + np.uint64(len(own)))
    return out, first
