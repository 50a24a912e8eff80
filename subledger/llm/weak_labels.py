"""Combine the votes of heuristic labellers without labelled data.

Each labeller votes 1, 0 or abstains (-1). Expectation-maximisation
estimates how often each votes 1 for true and for false items, and from that
the probability that an item is true. Items matter only through their votes,
so the fit runs over the counts of vote patterns: at most 3 ** labellers of
them, however many items there are.
"""

from __future__ import annotations

import math

ROUNDS = 60
# Votes that each rate starts with, so that no rate becomes 0 or 1.
SMOOTHING = 2.0


def _posterior(votes: tuple[int, ...], share: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(share / (1 - share))
    for vote, (if_true, if_false) in zip(votes, rates):
        if vote == 1:
            odds += math.log(if_true / if_false)
        elif vote == 0:
            odds += math.log((1 - if_true) / (1 - if_false))
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def fit_votes(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of "true" for each vote pattern; {} for no items."""
    if not counts:
        return {}
    labellers = range(len(next(iter(counts))))
    truth = {v: (v.count(1) + 0.5) / (v.count(1) + v.count(0) + 1) for v in counts}
    for _ in range(ROUNDS):
        total = sum(counts.values())
        share = (sum(truth[v] * n for v, n in counts.items()) + SMOOTHING / 2) / (total + SMOOTHING)
        rates = []
        for j in labellers:
            yes, all_ = [SMOOTHING * 0.7, SMOOTHING * 0.3], [SMOOTHING, SMOOTHING]
            for v, n in counts.items():
                if v[j] >= 0:
                    for side, weight in enumerate((truth[v], 1 - truth[v])):
                        yes[side] += weight * n * v[j]
                        all_[side] += weight * n
            rates.append((yes[0] / all_[0], yes[1] / all_[1]))
        truth = {v: _posterior(v, share, rates) for v in counts}
    return truth
