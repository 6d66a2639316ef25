"""Repeated passages against a count of all strings, and suffixes against plain sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from payaudit.llm import induced_sorting as I


@pytest.mark.parametrize("small,held", [(I.SMALL, I.HELD), (3, 5)])
def test_suffixes_come_sorted_with_common_prefixes(monkeypatch, small, held):
    # With the second setting all but the shortest texts recurse, and queues go to disk.
    monkeypatch.setattr(I, "SMALL", small)
    monkeypatch.setattr(I, "HELD", held)
    draw = random.Random(small)
    for _ in range(120):
        text = [draw.randrange(draw.choice([1, 2, 3, 20])) for _ in range(draw.randrange(1, 120))]
        text = bytes(text + text[len(text) // 3 :] * draw.choice([0, 1, 3]))
        parts = list(I.sorted_suffixes(np.frombuffer(text, np.uint8), reach=len(text)))
        places = np.concatenate([part[0] for part in parts]).tolist()
        assert places == sorted(range(len(text)), key=lambda at: text[at:], reverse=True)
        common = np.concatenate([part[2] for part in parts]).tolist()
        for a, b, found in zip(places, places[1:], common[1:]):
            x, y = text[a:], text[b:]
            assert found == min(255, next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y))))


def kept_by_count(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    """Bytes, removed stretches and what is left of each text, by counting all strings."""
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    result = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        stretches = int((gone[1:] & ~gone[:-1]).sum() + (gone[0] if len(text) else 0))
        result.append((len(text), stretches, bytes(b for b, out in zip(text, gone) if not out)))
    return result
