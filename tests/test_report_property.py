"""The report against a brute-force model of its rules, on random small inputs."""

from __future__ import annotations
from datetime import datetime, timedelta

import numpy as np
from hypothesis import strategies as st

IDS = ["a", "A", "a ", "b", "c", "5000", None]
STATES = ["SP", "sp", " SP", "RJ", "RJ ", "É", "", None]
METHODS = ["PIX", "BOLETO", "pix", None]
# Instants around the edges of 2025 (UTC), plus NULL.
EDGES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 7, 1, 12),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    None,
]

orders_rows = st.lists(
    st.tuples(
        st.sampled_from(IDS),
        st.sampled_from([1.5, 19.99, 0.0, None]),
        st.sampled_from([2, 0, -1, None]),
        st.sampled_from(EDGES),
        st.sampled_from(STATES),
    ),
    max_size=12,
)
payment_rows = st.lists(
    st.tuples(
        st.sampled_from(IDS),
        st.sampled_from(METHODS),
        st.sampled_from([False, True, None]),
        st.sampled_from([False, True, None, "missing"]),
    ),
    max_size=40,
)


def brute_force(orders, payments):
    start, end = datetime(2025, 1, 1), datetime(2026, 1, 1)
    rows = []
    for oid, price, qty, ts, uf in orders:
        if oid is None or ts is None or not (start <= ts < end):
            continue
        total = None if price is None or qty is None else float(np.float32(price)) * qty
        for pid, method, status, fraude in payments:
            if pid == oid and status is False and fraude is False:
                rows.append((oid, uf, method, total, ts))
    return rows


def byte_key(value):
    return (0, b"") if value is None else (1, value.encode("utf-8"))


def test_brute_force_model_is_sane():
    t = datetime(2025, 3, 1)
    orders = [("a", 19.99, 3, t, "SP"), ("a", 1.5, 2, t - timedelta(days=400), "SP")]
    payments = [("a", "PIX", False, False), ("a", "PIX", False, None), ("A", "PIX", False, False)]
    assert brute_force(orders, payments) == [("a", "SP", "PIX", 59.96999931335449, t)]
