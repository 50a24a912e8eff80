"""Find licence notices in texts by aligning them with templates.

Stretches of a text that hold enough of a template's longer words are
aligned with it; the share of template words that the alignment pairs is the
coverage. Case, punctuation and spacing don't count, so a notice in
capitals, in a table or with symbols around its words is found too. Words
that a template has in brackets must stand in the text as they are. Where
notices overlap, the one that fits best is reported.

Defined results: a null or empty text, and a template without words, match
nothing; a notice that a text repeats is reported each time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subledger.llm.alignment import align
from subledger.llm.notice_templates import NOTICES
from subledger.llm.words import LETTERS_ONLY, pieces, words


def _hashes(texts: list[str]) -> list[np.ndarray]:
    found = words(pa.array(texts, pa.string()), LETTERS_ONLY)
    return [found.hash[a:b] for a, b in zip(found.first[:-1], found.first[1:])]


def _places(text: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where ``part`` stands in ``text``."""
    at = np.flatnonzero(text[:max(0, len(text) - len(part) + 1)] == part[0])
    for j in range(1, len(part)):
        at = at[text[at + j] == part[j]]
    return at


def _within(places: np.ndarray, size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a part of ``size`` words stands between low and high."""
    return np.append(places, np.iinfo(np.int64).max - size)[np.searchsorted(places, low)] + size <= high


def _best(found: list[tuple]) -> list[tuple]:
    """Of notices that overlap, the one with the most words paired and the
    fewest left over in template and text."""
    taken: list[tuple[int, int]] = []
    out = []
    for x in sorted(found, key=lambda x: (x[0] + x[1] - 3 * x[2], x[3:])):
        low, high = x[3], x[4]
        at = bisect_left(taken, (low, high))
        if (at == 0 or taken[at - 1][1] <= low) and (at == len(taken) or taken[at][0] >= high):
            taken.insert(at, (low, high))
            out.append(x)
    return out


def _scan(notices: Mapping[str, str], coverage: float):
    names, templates = list(notices), _hashes(list(notices.values()))
    fixed = [[part for part in _hashes(re.findall(r"\[(.*?)\]", text, re.S)) if len(part)] for text in notices.values()]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *templates]))
    member = np.zeros((len(names), len(known) + 1), bool)  # the last column stands for all other words
    for own, template in zip(member, templates):
        own[np.searchsorted(known, template)] = True

    def search(text, k: int, number: np.ndarray):
        template, size = templates[k], len(templates[k])
        places = [_places(text.hash, part) for part in fixed[k]]
        if not size or not all(map(len, places)):
            return
        own, slack = member[k][number], size // 4 + 1
        total = np.concatenate([[0], np.cumsum(own, dtype=np.int32)])
        if total[-1] < coverage * size:
            return
        at = np.flatnonzero(own)
        at = at[total[np.minimum(at + size + slack, len(own))] - total[at] >= coverage * size]
        for part, where in zip(fixed[k], places):
            at = at[_within(where, len(part), at, at + size + slack)]
        done = 0
        for start in at.tolist():
            if start < done:
                continue
            row_end = int(text.first[np.searchsorted(text.first, start, "right")])
            end = min(start + size + 2 * slack, row_end)
            pairs = align(template.tolist(), text.hash[start:end].tolist())
            missing = int(np.ceil(coverage * size - 1e-9)) - len(pairs)
            if missing > 0:
                # Each word further adds one pair at most.
                done = min(start + missing, row_end)
                continue
            low, high = start + pairs[0][1], start + pairs[-1][1] + 1
            if all(_within(where, len(part), low, high) for part, where in zip(fixed[k], places)):
                done = high
                yield size, high - low, len(pairs), low, high, names[k]

    def run(batches):
        for batch in (p for b in batches for p in pieces(b)):
            text = words(batch.column("text"), LETTERS_ONLY)
            number = np.searchsorted(known, text.hash)
            if len(known):
                number[known[np.minimum(number, len(known) - 1)] != text.hash] = len(known)
            rows = []
            for size, _, equal, low, high, name in _best([x for k in range(len(names)) for x in search(text, k, number)]):
                row = int(np.searchsorted(text.first, low, "right")) - 1
                first = int(text.first[row])
                rows.append((batch.column("doc_id")[row].as_py(), name, low - first, high - first, equal / size))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                ["doc_id", "license", "start_word", "end_word", "coverage"])
    return run


def license_notices(documents: DataFrame, notices: Mapping[str, str] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """doc_id, license, start_word, end_word (exclusive, counting runs of
    letters and digits) and coverage of every notice found."""
    return documents.select("doc_id", "text").mapInArrow(
        _scan(notices, coverage), "doc_id long, license string, start_word long, end_word long, coverage double")
