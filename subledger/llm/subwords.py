"""Encode texts into the pieces of a SentencePiece model, and back.

An Aho-Corasick automaton over the pieces runs once over the text; at each
position its output links give every piece that ends there, and each of them
relaxes the best score of that position. The path of the highest summed
score is the encoding. A character that no piece covers becomes its UTF-8
bytes, so decoding returns every text exactly.

No piece has a space after another character, so texts fall apart before
each run of spaces and every distinct part is solved once per task, in a
cache of bounded size. (For a model with such pieces the whole text is one
part.)

Defined results: an empty text has no pieces; a null text has null pieces,
and they decode to null. The model is read where the job is planned and its
pieces, a vocabulary of fixed size, travel with the tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.llm.words import pieces

CACHED_PARTS = 200_000
CACHED_CHARS = 200
# What a character costs below the worst piece when it falls back to bytes.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as text (spaces written as spaces), their ids and scores, and
    the ids of the 256 single bytes."""

    texts: tuple[str, ...]
    ids: tuple[int, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_path: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
    if len(byte_ids) < 256:
        raise ValueError("the model has no pieces for single bytes, so not every text can be encoded")
    return Vocabulary(tuple(model.id_to_piece(i).replace("▁", " ") for i in plain), tuple(plain),
                      tuple(model.get_score(i) for i in plain), tuple(byte_ids[b] for b in range(256)))


class Encoder(dict):
    """Maps a part of a text to its piece ids, packed as 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        super().__init__()
        self.byte_ids = vocabulary.byte_ids
        self.fallback = min(vocabulary.scores) - FALLBACK_PENALTY
        self.automaton = ahocorasick.Automaton()
        for text, i, score in zip(vocabulary.texts, vocabulary.ids, vocabulary.scores):
            self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        whole = any(re.search("[^ ] ", text) for text in vocabulary.texts)
        self.parts = re.compile("(?s).+" if whole else " *[^ ]+| +").findall

    def __missing__(self, part: str) -> bytes:
        packed = np.array(self.best(part), np.int32).tobytes()
        if len(part) <= CACHED_CHARS:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = packed
        return packed

    def best(self, part: str) -> list[int]:
        """Piece ids of the highest summed score; of equal ones, the path
        whose last piece is the longest."""
        n = len(part)
        score, back = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        done = 0  # positions whose best score is final

        def settle(to: int) -> None:
            for p in range(done + 1, to + 1):
                if score[p] == -np.inf:  # no piece ends here from a reachable place
                    score[p], back[p] = score[p - 1] + self.fallback, (1, -1)

        for last, (length, own, i) in self.automaton.iter(part):
            if last > done:
                settle(last)
                done = last
            if score[last + 1 - length] + own > score[last + 1]:
                score[last + 1], back[last + 1] = score[last + 1 - length] + own, (length, i)
        settle(n)
        out, at = [], n
        while at:
            length, i = back[at]
            out += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(part[at - 1].encode())]
            at -= length
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, which counts as starting with a space."""
        return b"".join(map(self.__getitem__, self.parts(" " + text))) if text else b""


def _encode(vocabulary: Vocabulary, width: int):
    def run(batches):
        encoder = Encoder(vocabulary)
        for batch in (p for b in batches for p in pieces(b)):
            packed = [encoder.encode(t) if t else b"" for t in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], ids], [*batch.schema.names[:width], "pieces"])
    return run


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with ``pieces``, the piece ids of ``text`` (a column of
    that name is replaced)."""
    documents = documents.drop("pieces")
    schema = T.StructType([*documents.schema, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    out = documents.mapInArrow(_encode(vocabulary, len(documents.columns)), schema)
    return out.withColumn("pieces", F.when(F.col("text").isNotNull(), F.col("pieces")))


def _decode(vocabulary: Vocabulary, name: str):
    texts = {b: bytes([k]) for k, b in enumerate(vocabulary.byte_ids)} | {
        i: t.encode() for i, t in zip(vocabulary.ids, vocabulary.texts)}
    table = [texts.get(i, b"") for i in range(max(texts) + 1)]
    length = np.array([len(t) for t in table], np.int64)
    start, data = np.cumsum(length) - length, np.frombuffer(b"".join(table), np.uint8)

    def text_of(ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy().astype(np.int64)
        values = ids.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
        sizes = length[values]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        out = data[np.repeat(start[values] - ends + sizes, sizes) + np.arange(total)]
        rows = np.concatenate([[0], ends])[offsets - offsets[0]]
        keep = np.ones(total, bool)
        keep[rows[:-1][np.diff(rows) > 0]] = False  # the space that encoding puts first
        rows = rows - np.concatenate([[0], np.cumsum(np.diff(rows) > 0)])
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(out[keep])).cast(pa.string())

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("pieces").fill_null([])
                yield pa.RecordBatch.from_arrays([*part.columns, text_of(ids)], [*part.schema.names, name])
    return run


def decode(encoded: DataFrame, vocabulary: Vocabulary, name: str = "decoded") -> DataFrame:
    """The rows with the text that their ``pieces`` stand for."""
    encoded = encoded.drop(name)
    schema = T.StructType([*encoded.schema, T.StructField(name, T.StringType())])
    out = encoded.mapInArrow(_decode(vocabulary, name), schema)
    return out.withColumn(name, F.when(F.col("pieces").isNotNull(), F.col(name)))
