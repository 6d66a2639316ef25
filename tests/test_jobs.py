"""Jobs that write the report: the batch job, overwrite, backfill and the stream."""

from __future__ import annotations

import glob
import logging
import os
from collections import Counter

import pytest


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_preview_table_shows_values_whole_and_nulls():
    from pyspark.sql import Row

    from payaudit.plans.job import format_preview

    long_id = "x" * 80
    text = format_preview(
        [Row(id_pedido=long_id, uf=None, forma_pagamento="PIX", valor_total=59.96999931335449, data_pedido=None)]
    )
    lines = text.splitlines()
    assert lines[1].startswith("|id_pedido") and long_id in lines[3]
    assert "|NULL|" in lines[3].replace(" ", "") and "59.96999931335449" in lines[3]
    assert len({len(line) for line in lines}) == 1


def prepare_orders_join(orders, payments):
    from payaudit.plans.report import prepare_orders, prepare_payments

    return prepare_orders(orders, 2025).join(prepare_payments(payments), "id_pedido").drop(
        "_payment_fingerprint"
    )
