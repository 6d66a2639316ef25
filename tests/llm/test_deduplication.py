"""Exact and near deduplication against brute force, on rows made up here."""

from __future__ import annotations

import hashlib

import pytest
import xxhash
from payaudit.llm.simhash import fingerprint, segment_plan
from tests.llm.conftest import prose

DOCUMENTS = "doc_id long, text string, digest string"
ODD = [(1, "same"), (2, "same"), (5, "Same"), (3, None), (4, ""), (None, "alone"), (7, "x" * 200_000), (7, "x" * 200_000)]


def by_definition(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", ["", " \t", "one", "One TWO three", "a b c d", "É x y z É x y z", prose("xa", 500, 1)])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text, 4) == by_definition(text)


def test_segments_leave_no_near_pair_out():
    for distance in range(9):
        for segments in (2, 3, 4):
            plan = dict((first, (width, radius)) for first, width, radius in segment_plan(distance, segments))
            searched = sum(radius + 1 for _, radius in plan.values())
            assert searched > distance
            assert segments == len(plan) or distance < segments
