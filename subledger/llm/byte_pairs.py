"""Encode texts with the merges of a byte-level BPE tokenizer, and decode them.

Texts fall apart into words by the tokenizer's own character classes, and
every distinct word of a block is encoded once. The sorted words, each with
the length of the beginning it shares with the word before, are a trie walked
depth first. The encoding of a beginning is that of a shorter beginning plus
one last token, so each node of the trie only needs its last token, and words
that begin alike share all the work on what they share.

Which token is the last one follows from the merges alone: of the tokens that
end at a node, it is the one whose left neighbour, the last token of the
beginning before it, stays apart from it through all merges.

Defined results: a null text has null ids and decodes to null; an empty one
has none. Special tokens that stand in a text are encoded as such. The
tokenizer file is read where the job is planned, and its vocabulary, of fixed
size, travels with the tasks. Documents are not shuffled.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.llm.words import pieces

KNOWN_WORDS = 300_000  # encodings kept from block to block
KNOWN_CHARS = 64  # longest word whose encoding is kept
BLOCK_WORDS = 400_000  # words whose new ones are encoded together
PART_CHARS = 1_000_000
NEVER = 1 << 40


@dataclass(frozen=True)
class Merges:
    """Bytes of every token by id, the merges as ids (left, right, merged) in
    order, special tokens, and the letters, digits and spaces as the insides
    of regular-expression classes."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    special: tuple[tuple[str, int], ...]
    letters: str
    digits: str
    spaces: str


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in tokenizer files:
    printable ones for themselves, the others from U+0100 on in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _character_classes(splits) -> tuple[str, str, str]:
    """Letters, digits and spaces of the tokenizer, as class ranges over all
    characters of up to 16 bits."""
    kinds: dict[str, list[str]] = {"a": [], "1": [], " ": []}
    for c in map(chr, (*range(0xD800), *range(0xE000, 0x10000))):
        joins = next((k for k in "a1!" if len(splits(k + c)) == 1), " ")
        if joins != "!":
            kinds[joins].append(c)
    out = []
    for chars in kinds.values():
        codes = np.array([ord(c) for c in chars])
        cuts = np.flatnonzero(np.diff(codes) != 1)
        low, high = codes[np.concatenate([[0], cuts + 1])], codes[np.concatenate([cuts, [len(codes) - 1]])]
        out.append("".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(low.tolist(), high.tolist())))
    return tuple(out)


def read_merges(tokenizer_path: str) -> Merges:
    """Read a byte-level BPE tokenizer in the JSON form of ``tokenizers``."""
    import tokenizers

    with open(tokenizer_path, encoding="utf-8") as file:
        config = json.load(file)
    model, split = config["model"], config["pre_tokenizer"] or {}
    plain = not (config["normalizer"] or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"))
    if not plain or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        raise ValueError("only byte-level tokenizers without normalizer, prefixes and suffixes can be read")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"]):
        raise ValueError("special tokens that take in their surroundings can't be read")
    letters, ids = _byte_letters(), model["vocab"]
    special = tuple((t["content"], t["id"]) for t in config["added_tokens"])
    tokens = [b""] * (1 + max([*ids.values(), *(i for _, i in special)]))
    for text, i in ids.items():
        tokens[i] = bytes(letters[c] for c in text)
    for text, i in special:
        tokens[i] = text.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = tuple((ids[a], ids[b], ids[a + b]) for a, b in pairs)
    made = {ids[c] for c in letters}
    for left, right, merged in merges:
        if left not in made or right not in made or merged in made:
            raise ValueError("each merge must join known tokens into a new one")
        made.add(merged)
    splitter = tokenizers.Tokenizer.from_file(tokenizer_path).pre_tokenizer.pre_tokenize_str
    return Merges(tuple(tokens), merges, special, *_character_classes(splitter))


class Splitter:
    """Cuts texts into words and special tokens as the tokenizer does."""

    def __init__(self, merges: Merges):
        import tokenizers

        a, n, s = merges.letters, merges.digits, merges.spaces
        self.words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{a}]+| ?[{n}]+| ?[^{a}{n}{s}]+|[{s}]+(?![^{s}])|[{s}]+").findall
        self.special = re.compile("(" + "|".join(re.escape(t) for t, _ in sorted(merges.special, reverse=True)) + ")") if merges.special else None
        self.break_ = re.compile("(?<=[0-9A-Za-z]) ")
        self.library = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded size; no word spans two of them."""
        at = 0
        while len(text) - at > PART_CHARS and (cut := self.break_.search(text, at + PART_CHARS)):
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:] if at else text

    def split(self, text: str) -> Iterator[tuple[list[str], bool]]:
        """Lists of words in order, and whether each is a special token."""
        for k, stretch in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                yield [stretch], True
            elif stretch:
                for part in self._parts(stretch):
                    # The classes cover characters of up to 16 bits; the library splits rarer ones.
                    wide = len(part.encode("utf-16-le")) > 2 * len(part)
                    yield [part[a:b] for _, (a, b) in self.library(part)] if wide else self.words(part), False


class Encoder:
    def __init__(self, merges: Merges):
        self.rank = {(a, b): k for k, (a, b, _) in enumerate(merges.merges)}
        self.halves = {merged: (k, a, b) for k, (a, b, merged) in enumerate(merges.merges)}
        self.apart: dict[tuple[int, int], bool] = {}
        self.ids: dict[bytes, int] = {}
        made = {m for _, _, m in merges.merges}
        lengths: dict[bytes, set[int]] = defaultdict(set)
        for i, token in enumerate(merges.tokens):
            # A token can only occur if its own halves don't merge with each other's parts before.
            if i in made and self._apart(*self.halves[i][1:], self.halves[i][0]):
                self.ids[token] = i
                lengths[token[-2:]].add(len(token))
            elif len(token) == 1:
                self.ids[token] = i
        self.lengths = {end: sorted(n, reverse=True) for end, n in lengths.items()}
        self.splitter = Splitter(merges)
        self.special = {text: np.array([i], np.int32).tobytes() for text, i in merges.special}
        self.known: dict[str, bytes] = {}

    def _apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether two neighbours come out of the merges as they are: no
        merge joined the parts that met at their border while both existed.
        Of equal merges, the left one comes first."""
        left_until = right_until = until
        while True:
            rank = self.rank.get((left, right), NEVER)
            if rank < left_until and rank <= right_until:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                left_until, _, left = a
            else:
                right_until, right, _ = b

    def _trie(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """Distinct words depth first, with the length of the path that each
        shares with the word before."""
        before = b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            yield word, shared
            before = word

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(word, packed ids) of distinct words."""
        ids, lengths, apart = self.ids, self.lengths, self.apart
        last, begin = [-1], [0]  # for each node on the path: its last token, and where that begins
        for word, shared in self._trie(words):
            del last[shared + 1:], begin[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 2:end], ()) if end > 1 else ():
                    token = ids.get(word[end - size:end]) if size <= end else None
                    if token is None:
                        continue
                    if size == end:
                        break
                    pair = last[end - size], token
                    good = apart.get(pair)
                    if good is None:
                        good = apart[pair] = self._apart(*pair)
                    if good:
                        break
                else:
                    size, token = 1, ids[word[end - 1:end]]
                last.append(token)
                begin.append(end - size)
            at, out = len(word), []
            while at:
                out.append(last[at])
                at = begin[at]
            yield word, array("i", out[::-1]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for row, text in enumerate(texts):
            for words, special in self.splitter.split(text) if text else ():
                waiting.append((out[row], words, special))
                size += len(words)
                if size > BLOCK_WORDS:
                    self._settle(waiting)
                    waiting, size = [], 0
        self._settle(waiting)
        return [packed[0] if len(packed) == 1 else b"".join(packed) for packed in out]

    def _settle(self, waiting: list[tuple[list[bytes], list[str], bool]]) -> None:
        """Encode the new words of a block together, then all its lists."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*(words for _, words, special in waiting if not special)) - self.known.keys()
        for word, packed in self.encode_words(word.encode() for word in new):
            self.known[word.decode()] = packed
        for packed, words, special in waiting:
            packed.append(self.special[words[0]] if special else b"".join(map(self.known.__getitem__, words)))
        for word in new:
            if len(word) > KNOWN_CHARS:
                del self.known[word]


def _encode(merges: Merges, width: int):
    def run(batches):
        encoder = Encoder(merges)
        for batch in (p for b in batches for p in pieces(b)):
            packed = encoder.encode(batch.column("text").to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], ids], [*batch.schema.names[:width], "ids"])
    return run


def encode(documents: DataFrame, merges: Merges) -> DataFrame:
    """The documents with ``ids``, the token ids of ``text`` (a column of that
    name is replaced)."""
    documents = documents.drop("ids")
    schema = T.StructType([*documents.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    out = documents.mapInArrow(_encode(merges, len(documents.columns)), schema)
    return out.withColumn("ids", F.when(F.col("text").isNotNull(), F.col("ids")))


def _decode(merges: Merges, name: str):
    length = np.array([len(t) for t in merges.tokens], np.int64)
    start, data = np.cumsum(length) - length, np.frombuffer(b"".join(merges.tokens), np.uint8)

    def text_of(ids: np.ndarray) -> str:
        out = []
        for at in range(0, len(ids), PART_CHARS):
            part = ids[at:at + PART_CHARS]
            sizes = length[part]
            ends = np.cumsum(sizes)
            out.append(data[np.repeat(start[part] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace")

    def run(batches):
        for batch in batches:
            column = batch.column("ids").fill_null([])
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            texts = (text_of(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])
    return run


def decode(encoded: DataFrame, merges: Merges, name: str = "decoded") -> DataFrame:
    """The rows with the text that their ``ids`` stand for; bytes that are no
    text become replacement characters."""
    encoded = encoded.drop(name)
    schema = T.StructType([*encoded.schema, T.StructField(name, T.StringType())])
    out = encoded.mapInArrow(_decode(merges, name), schema)
    return out.withColumn(name, F.when(F.col("ids").isNotNull(), F.col(name)))
