"""Periodic runs of words against a search of every start and period."""

from __future__ import annotations

import random

import pytest

from payaudit.llm.periodic_runs import runs_of


def runs_by_trial(words, min_words, min_periods):
    found, n = set(), len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, min_periods * period):
                found.add((start, length, period))
            start = max(end, start + 1) if end > start else start + 1
    # Of equal stretches only the smallest period counts.
    smallest = {}
    for start, length, period in sorted(found, key=lambda run: -run[2]):
        smallest[start, length] = period
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words,min_periods", [(24, 3), (6, 2), (5, 4), (1, 2)])
def test_runs_equal_those_found_by_trial(min_words, min_periods):
    draw = random.Random(min_words * 10 + min_periods)
    texts = [[], [b"x"], [b"x"] * 60, [b"x", b"y"] * 20 + [b"x"]]
    for _ in range(400):
        words = []
        while len(words) < draw.randrange(1, 90):
            part = [draw.choice([b"a", b"b", b"c"][: draw.randrange(1, 4)]) for _ in range(draw.randrange(1, 9))]
            words += part * draw.choice([1, 1, 3, 6])
        texts.append(words)
    assert runs_of(texts, min_words, min_periods) == [runs_by_trial(w, min_words, min_periods) for w in texts]
