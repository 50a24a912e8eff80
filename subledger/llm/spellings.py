"""Group spelling variants: words that differ by one letter, and the common
form that each of them leads to.

Words are runs of Latin letters, A-Z in lower case, of at least ``min_letters``
letters and ``min_count`` occurrences. Two are near if they differ by exactly
one inserted, deleted or replaced letter; that is so exactly when the letters
they share at the beginning and at the end make up all of the longer word but
one. Tiles of words are compared with each other at once: their letters stand
in padded matrices, one aligned left and one aligned right, and columns are
compared until no pair of the tile agrees.

Which words meet in a tile: a pair whose shorter word has b letters shares
some number of letters at the beginning, from 0 to b - 1. That range is cut in
three, and for each part the letters that all such pairs have in common, at
both ends, are a key. So each pair meets under exactly one key. Where a key
has more than ``GROUP_WORDS`` words, its part is cut into single numbers,
whose keys leave one letter open and so hold few words whatever the data.

Defined results: a null or empty text has no words; a table without enough
words gives an empty result; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.operators.joins import broadcast_if_small
from subledger.sources.interim import materialize

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
GROUP_WORDS = 2048
TILE = 64
CELLS = 1 << 18  # pairs compared at a time
FOUND = "word string, near string, near_n long"


def letter_runs(text: str | Column) -> Column:
    """The runs of Latin letters of a text, A-Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(LETTERS), F.lit(0))


def word_counts(documents: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """word and n, its occurrences in all texts."""
    each = documents.select(F.explode(letter_runs("text")).alias("word")).where(F.length("word") >= min_letters)
    return each.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _keyed(rows: DataFrame, parts: str) -> DataFrame:
    """The words under the key of each part (low, high) of the range."""
    return (rows.withColumn("part", F.explode(F.expr(parts))).select("word", "n", "band", "part.low", "part.high")
            .withColumn("key", F.expr("xxhash64(band, low, left(word, low), right(word, band - 1 - high))")))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by key, cut so that none ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _tiles(key: np.ndarray) -> np.ndarray:
    """(first row, rows, first row, rows, size) of each pair of blocks that
    one key has, ``size`` being the least power of two that holds both."""
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.concatenate([start, [len(key)]]))
    small = (size > 1) & (size <= TILE)
    out = [np.stack([start, size, start, size], axis=1)[small]]
    for at, n in zip(start[size > TILE].tolist(), size[size > TILE].tolist()):
        blocks = np.arange(at, at + n, TILE)
        rows = np.minimum(at + n - blocks, TILE)
        a, b = np.triu_indices(len(blocks))
        out.append(np.stack([blocks[a], rows[a], blocks[b], rows[b]], axis=1))
    tiles = np.concatenate(out)
    widest = np.maximum(tiles[:, 1], tiles[:, 3])
    return np.column_stack([tiles, 1 << np.ceil(np.log2(widest)).astype(np.int64)])


def _shared(a: np.ndarray, b: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """How many leading columns each pair of words of a tile shares."""
    alive, total = alive.copy(), np.zeros(alive.shape, np.int32)
    for column in range(a.shape[-1]):
        alive &= a[:, :, None, column] == b[:, None, :, column]
        if not alive.any():
            break
        total += alive
    return total


def near_pairs(words: np.ndarray, key: np.ndarray, low: np.ndarray, high: np.ndarray, band: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the pairs that are near, belong to the band (its number is the
    length of the shorter word) and share ``low`` to ``high`` first letters.
    Rows are sorted by key; words have ``band`` letters or one more."""
    width = band + 1
    left = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint8)
    length = band + (left[:, band] != 0)
    right = left[:, ::-1].copy()
    right[length == band] = np.roll(right[length == band], -1, axis=1)
    tiles = _tiles(key)
    for size in np.unique(tiles[:, 4]).tolist():
        own = tiles[tiles[:, 4] == size]
        for at in range(0, len(own), max(1, CELLS // size ** 2)):
            a0, a_rows, b0, b_rows, _ = own[at:at + max(1, CELLS // size ** 2)].T
            place = np.arange(size)
            a, b = (np.minimum(first[:, None] + place, len(words) - 1) for first in (a0, b0))
            pairs = (place < a_rows[:, None])[:, :, None] & (place < b_rows[:, None])[:, None, :] & (a[:, :, None] < b[:, None, :])
            pairs &= (length[a] == band)[:, :, None] | (length[b] == band)[:, None, :]
            pairs &= (low[a][:, :, None] == low[b][:, None, :]) & (high[a][:, :, None] == high[b][:, None, :])
            begin = _shared(left[a], left[b], pairs)
            count = np.minimum(begin, band - 1)
            pairs &= (count >= low[a][:, :, None]) & (count <= high[a][:, :, None])
            end = _shared(right[a], right[b], pairs)
            tile, i, j = np.nonzero(pairs & (begin + end >= np.maximum(length[a][:, :, None], length[b][:, None, :]) - 1))
            yield a[tile, i], b[tile, j]


def _compare(batches):
    for table in _whole_groups(batches):
        bands = table.column("band").to_numpy()
        for band in np.unique(bands).tolist():
            part = table.filter(pa.array(bands == band))
            words, n = np.array(part.column("word").to_pylist(), object), part.column("n").to_numpy()
            key, low, high = (part.column(c).to_numpy() for c in ("key", "low", "high"))
            for i, j in near_pairs(words, key, low, high, band):
                both, other = np.concatenate([i, j]), np.concatenate([j, i])
                yield pa.RecordBatch.from_arrays([pa.array(words[both], pa.string()), pa.array(words[other], pa.string()),
                                                  pa.array(n[other])], ["word", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """word, near and near_n for both directions of every near pair."""
    banded = counts.withColumn("band", F.explode(F.array(F.length("word") - 1, F.length("word"))))
    cuts = "int((band + 1) / 3)", "int((2 * band + 2) / 3)"
    keyed = _keyed(banded, f"array(named_struct('low', 0, 'high', {cuts[0]} - 1), named_struct('low', {cuts[0]}, 'high', {cuts[1]} - 1),"
                           f" named_struct('low', {cuts[1]}, 'high', band - 1))")
    crowded = materialize(keyed.groupBy("key").count().where(F.col("count") > GROUP_WORDS).select("key"), "spelling-keys")
    crowded = broadcast_if_small(crowded, crowded.count(), 16)
    finer = _keyed(keyed.join(crowded, "key", "left_semi"), "transform(sequence(low, high), x -> named_struct('low', x, 'high', x))")
    rows = keyed.join(crowded, "key", "left_anti").unionByName(finer)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, FOUND)


def _roots(links: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms. Each round doubles the
    steps taken, and a form is at least twice as frequent as its word, so a
    few rounds reach every end."""
    links = materialize(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return links.select("word", "root")


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row for each word: ``form``, its most frequent near word (of equal
    ones the first in order), if that occurs at least ``ratio`` times as often;
    ``root``, where the chain of forms ends, the word itself if it has none;
    n, n_near (its near words) and form_n (how often the form occurs)."""
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counts = materialize(word_counts(documents, min_letters, min_count), "spelling-words")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = -F.col("best.order")
    known = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("found")), "spelling-forms")
    known = known.select("word", "found.form", "n", "n_near", "found.form_n")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
