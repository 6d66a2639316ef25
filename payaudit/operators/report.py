"""The report's building blocks: DataFrame in, DataFrame out, all lazy.

Each operator is a plain function usable with ``DataFrame.transform``. None of
them collects data or changes the session; Catalyst fuses the filters and
projections into the scans and picks the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payaudit.functions.columns import (
    declined_and_legitimate,
    in_calendar_year,
    order_total,
)
from payaudit.operators.positions import with_positions
from payaudit.operators.skew import HotKey, skew_join
from payaudit.schemas import REPORT_SORT_COLUMNS

# Hidden column carried from the payment row to the report row. It breaks
# ties in the report's sort, so rows of one very large order (same state,
# method and date) can still be spread over many sort tasks.
TIE_COLUMN = "_payment_fingerprint"


def with_order_total(orders: DataFrame) -> DataFrame:
    """Append ``valor_total`` = unit price widened to DOUBLE times quantity."""
    return orders.withColumn("valor_total", order_total())


def created_in_year(orders: DataFrame, year: int, time_zone: str = "UTC") -> DataFrame:
    """Keep orders whose ``data_criacao`` falls in ``year`` of ``time_zone``."""
    return orders.where(in_calendar_year("data_criacao", year, time_zone))


def declined_legitimate(payments: DataFrame) -> DataFrame:
    """Keep payments declined (status false) although judged legitimate."""
    return payments.where(declined_and_legitimate())


def join_payments(
    orders: DataFrame,
    payments: DataFrame,
    *,
    orders_hot: Sequence[HotKey] = (),
    payments_hot: Sequence[HotKey] = (),
) -> DataFrame:
    """Inner join on ``id_pedido``: one row per (order row, payment row) pair.

    Keys match exactly (case and spaces count); NULL and unmatched keys drop;
    repeated rows on either side multiply. Hot keys, when given, are spread
    over several tasks (see :mod:`payaudit.operators.skew`).
    """
    return skew_join(
        orders, payments, "id_pedido", left_hot=orders_hot, right_hot=payments_hot
    )


def report_columns(joined: DataFrame) -> DataFrame:
    """The report's five columns; the order's ``data_criacao`` becomes ``data_pedido``.

    The joined rows must carry ``valor_total`` (see :func:`with_order_total`).
    A tie-break column, when present, is kept for :func:`sort_report`.
    """
    extra = [TIE_COLUMN] if TIE_COLUMN in joined.columns else []
    return joined.select(
        "id_pedido",
        "uf",
        "forma_pagamento",
        "valor_total",
        F.col("data_criacao").alias("data_pedido"),
        *extra,
    )


def report_sort_order(df: DataFrame) -> list[Column]:
    """The report's order: uf, forma_pagamento, data_pedido ascending, NULLs first.

    Strings compare by their UTF-8 bytes (Spark's binary collation), so
    ``' SP' < 'AC' < 'RJ' < 'RJ ' < 'sp'``. Later keys only break ties, so
    that the order is repeatable and a large tie can be split across tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in REPORT_SORT_COLUMNS]
    keys += [F.col("id_pedido").asc_nulls_first(), F.col("valor_total").asc_nulls_first()]
    if TIE_COLUMN in df.columns:
        keys.append(F.col(TIE_COLUMN).asc_nulls_first())
    return keys


def sort_report(report: DataFrame) -> DataFrame:
    """Globally sort report rows into the report's order (a range shuffle)."""
    return report.orderBy(*report_sort_order(report))


def without_tie_column(df: DataFrame) -> DataFrame:
    """``df`` without the hidden tie-break column, when it has one."""
    return df.drop(TIE_COLUMN) if TIE_COLUMN in df.columns else df


def preview(report: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` report rows in report order, with ``posicao`` 1..k.

    Runs as a top-k (each task keeps its best ``k`` rows), never as a full
    sort; only those ``k`` rows are numbered, in one small task.
    """
    order = report_sort_order(report)
    top = report.orderBy(*order).limit(k)
    numbered = top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return without_tie_column(numbered)


def sorted_with_positions(report: DataFrame) -> DataFrame:
    """Every report row with ``posicao``, its 1-based place in report order."""
    return without_tie_column(with_positions(sort_report(report), "posicao"))
