"""Native span search against plain regular expressions. All names, numbers and keys are made up for the test."""

import random
import re

from subledger.llm.pii import find_personal_data, redact

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


# Without this character the pattern can't match, and trying takes long.
HOLDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() if HOLDS[k] in (text or "") for m in re.finditer(p, text or "") if valid(k, m[0])]


def made_up_texts():
    rng = random.Random(8)
    parts = ["a.b+c@mail.example.com", "x@y", "x@y.z_q@w.example", "1.2.3.4.5.6.7.8", "256.1.1.1", "0010.0.0.255", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (743) 555-3824", "+49 30", "+1.2.3.4.5.6.7.8.9", "é\U0001f600", "12 34", "@", "+", ".", "-", " ", "\n", "word",
             "call 030 5551 2345", "token = \"2321bac4d15ec8f90433955bf9d3cf61da5bdd1e\"", "page 12-13-14", "me [at] host [dot] example"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(12))) for _ in range(400)]
    return texts + [None, "", "a" * 200_000, "1" * 100_000, "1.1.1.1 " * 300, "a@b.c" * 200]


def test_base_spans_equal_plain_search(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == plain_spans(text), text[:200]
    more = {texts[i][s.start:s.end] for i, r in got.items() for s in r.more}
    assert "2321bac4d15ec8f90433955bf9d3cf61da5bdd1e" in more and not any("12-13-14" == m for m in more)


def test_text_with_very_many_matches(spark):
    text = "é a@b.example, 1.2.3.4 x " * 20_000
    df = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    got = find_personal_data(df).collect()
    assert len(got) == 2 and all([tuple(s) for s in r.base] == plain_spans(text) for r in got)
    assert [r.text for r in redact(df).collect()] == ["é [EMAIL], [IP] x " * 20_000] * 2


def test_redaction(spark):
    df = spark.createDataFrame([(1, "é a@b.example, +1 (743) 555-3824.", 5), (2, None, 5), (3, "plain", 5)], "doc_id long, text string, n long")
    assert [tuple(r) for r in redact(df).orderBy("doc_id").collect()] == [(1, "é [EMAIL], [PHONE].", 5), (2, None, 5), (3, "plain", 5)]
    assert redact(df.limit(0)).count() == 0
