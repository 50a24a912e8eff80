"""Encoding against trying every segmentation, and exact round trips."""

import os
import random

import pytest

from subledger.llm.subwords import Encoder, Vocabulary, decode, encode, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_score(text, scores, fallback):
    best = [0.0]
    for end in range(1, len(text) + 1):
        ends = [best[k] + scores[text[k:end]] for k in range(end) if text[k:end] in scores]
        best.append(max(ends) if ends else best[-1] + fallback)
    return best[-1]


def test_highest_score(vocabulary):
    rng = random.Random(2)
    small = Vocabulary((" ", "a", "b", "ab", " a", "ba", "aba", "bb ", "  "), tuple(range(300, 309)),
                       tuple(rng.uniform(-9, -1) for _ in range(9)), tuple(range(256)))
    for vocab in (small, vocabulary):
        scores, encoder = dict(zip(vocab.texts, vocab.scores)), Encoder(vocab)
        of = dict(zip(vocab.ids, vocab.scores))
        for _ in range(300):
            text = "".join(rng.choices("ab theé", k=rng.randrange(1, 14)))
            ids = encoder.best(text)
            left = [i for i in ids if i not in of]
            chars = bytes(vocab.byte_ids.index(i) for i in left).decode()
            assert sum(of.get(i, 0) for i in ids) + len(chars) * encoder.fallback == pytest.approx(
                best_score(text, scores, encoder.fallback))


def test_round_trip_of_odd_texts(spark, vocabulary):
    texts = ["", None, " ", "  two  spaces ", "▁ literal", "tab\tline\r\n\x00", "café \U0001f600 中文",
             "x" * 30_000, "word " * 20_000, "<s> </s> <0x41>", "a", "a"]
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    out = decode(encode(df, vocabulary), vocabulary).collect()
    assert [r.decoded for r in sorted(out, key=lambda r: r.doc_id)] == texts
    assert [r.pieces for r in sorted(out, key=lambda r: r.doc_id)][:2] == [[], None]
    assert decode(encode(df.limit(0), vocabulary), vocabulary).count() == 0
