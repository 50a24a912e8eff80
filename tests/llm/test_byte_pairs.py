"""Encoding against the tokenizers library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tokenizers

from subledger.llm.byte_pairs import Encoder, decode, encode, read_merges


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def merges(path):
    return read_merges(path)


def library_ids(path, texts):
    library = tokenizers.Tokenizer.from_file(path)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_library(path, merges):
    rng = random.Random(5)
    common = "aaaabbbcdetheinr   'sS\n\t\x0b\x1c\x1f\x85\xa0 123²½éàß中文ـ́\U0001f600\U0001d518 .,;--<>|_="
    texts = ["".join(rng.choices(common, k=rng.randrange(40))) for _ in range(8000)]
    texts += ["".join(rng.choices("ab ", k=rng.randrange(60))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x3000), rng.randrange(0xE000, 0x11000), rng.randrange(0x1F000, 0x1FA00)]))
                      for _ in range(rng.randrange(30))) for _ in range(2000)]
    texts += ["<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext", "word 12, " * 150_000]
    got = [np.frombuffer(packed, np.int32).tolist() for packed in Encoder(merges).encode(texts)]
    assert got == library_ids(path, texts)


def test_round_trip_of_odd_texts(spark, path, merges):
    texts = ["", None, " ", "  two  spaces ", "tab\tline\r\n\x00", "café \U0001f600 中文", "x" * 30_000, " " * 9_000, "a", "a", "<|endoftext|>"]
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    out = sorted(decode(encode(df, merges), merges).collect(), key=lambda r: r.doc_id)
    assert [r.decoded for r in out] == texts
    assert [r.ids or [] for r in out] == library_ids(path, texts) and out[1].ids is None
    assert decode(encode(df.limit(0), merges), merges).count() == 0


def test_ids_that_are_no_text(spark, path, merges):
    ids = [[merges.tokens.index(b"\xc3")], [5, merges.tokens.index(b"\xff"), 5], [], None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "doc_id long, ids array<int>")
    library = tokenizers.Tokenizer.from_file(path)
    want = [None if x is None else library.decode(x, skip_special_tokens=False) for x in ids]
    assert [r.decoded for r in sorted(decode(df, merges).collect(), key=lambda r: r.doc_id)] == want
