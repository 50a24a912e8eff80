"""Patience alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence, of pairs sorted by their first number, whose
    second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        before.append(piles[at - 1] if at else -1)
        tops[at:at + 1] = [b]
        piles[at:at + 1] = [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both sequences.

    Equal ends are paired off; words that occur once in both parts anchor the
    rest, along their longest common order; the gaps between anchors are
    aligned in the same way. A gap without such words stays unpaired."""
    out, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once: dict[int, int] = {}
        for i in range(a0, a1):
            once[a[i]] = -1 if a[i] in once else i
        other: dict[int, int] = {}
        for j in range(b0, b1):
            if once.get(b[j], -1) >= 0:
                other[b[j]] = -1 if b[j] in other else j
        anchors = _rising(sorted((once[w], j) for w, j in other.items() if j >= 0))
        for i, j in anchors:
            parts.append((a0, i, b0, j))
            out.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            parts.append((a0, a1, b0, b1))
    return sorted(out)
