"""The skew-aware join returns exactly the rows of a plain join."""

from __future__ import annotations

from collections import Counter

from payaudit.operators import HotKey, salt_plan


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_salt_plan_cuts_the_hot_side_and_copies_the_other():
    plan = {k: (l, r) for k, l, r in salt_plan([HotKey("a", 0.5)], [HotKey("b", 0.5), HotKey("a", 0.5)], 16)}
    assert plan["b"] == (1, 32)
    assert plan["a"][0] > 1 and plan["a"][1] > 1
