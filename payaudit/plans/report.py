"""The declined-but-legitimate report.

Which orders created in a given year had a payment that was declined even
though the fraud assessment judged it legitimate? One report row per
qualifying (order row, payment row) pair:

    Sort [uf, forma_pagamento, data_pedido]
    └─ Project [id_pedido, uf, forma_pagamento, valor_total, data_pedido]
       └─ Join Inner on id_pedido            (large orders split by AQE)
          ├─ Filter data_criacao in [Y-01-01, Y+1-01-01)   pushed to the scan
          │  └─ orders, pruned to 4 columns, valor_total = price * quantity
          └─ Filter status = false AND avaliacao_fraude.fraude = false
             └─ payments, pruned to the method and a row fingerprint
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.functions.columns import in_calendar_year, row_fingerprint
from payaudit.operators.report import (
    TIE_COLUMN,
    declined_legitimate,
    join_payments,
    report_columns,
    sort_report,
    with_order_total,
    without_tie_column,
)
from payaudit.operators.skew import find_hot_keys

logger = logging.getLogger(__name__)

DEFAULT_YEAR = 2025

# Payment columns hashed into the tie-break fingerprint, as far as the table has
# them: they vary between the attempts of one order, and add little to what the
# scan must read.
_FINGERPRINT_COLUMNS = ["valor_pagamento", "data_processamento"]


def prepare_orders(
    orders: DataFrame, year: int, time_zone: str = "UTC", *, parse_all: bool = False
) -> DataFrame:
    """Orders of the year with their total, pruned to the columns the report uses.

    The year reaches the scan as a pushed filter. A text source then skips rows
    of other years before it has parsed them; with ``parse_all`` the filter stays
    above the scan, so that a malformed order of any year fails the read.
    """
    in_year = in_calendar_year("data_criacao", year, time_zone)
    return (
        with_order_total(orders)
        .where(F.coalesce(in_year, F.lit(False)) if parse_all else in_year)
        .select("id_pedido", "uf", "valor_total", "data_criacao")
    )


def prepare_payments(payments: DataFrame) -> DataFrame:
    """Declined-but-legitimate payments, pruned to what the report uses."""
    varying = [c for c in _FINGERPRINT_COLUMNS if c in payments.columns]
    return payments.transform(declined_legitimate).select(
        "id_pedido",
        "forma_pagamento",
        row_fingerprint("id_pedido", "forma_pagamento", *varying).alias(TIE_COLUMN),
    )


def report_rows(
    orders: DataFrame,
    payments: DataFrame,
    year: int = DEFAULT_YEAR,
    *,
    time_zone: str = "UTC",
    parse_all: bool = False,
) -> DataFrame:
    """Unsorted report rows, carrying the hidden tie-break column.

    A plain join: adaptive execution splits the partition of an order that
    holds a large share of all payments.
    """
    orders_of_year = prepare_orders(orders, year, time_zone, parse_all=parse_all)
    return report_columns(join_payments(orders_of_year, prepare_payments(payments)))


def declined_legitimate_report(
    orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR, *, time_zone: str = "UTC"
) -> DataFrame:
    """The sorted report of orders created in ``year`` with a declined-but-legitimate payment.

    Columns: ``id_pedido``, ``uf``, ``forma_pagamento``, ``valor_total``
    (DOUBLE) and ``data_pedido`` (the order's ``data_criacao``). The year is
    the calendar year of ``time_zone``. Repeated rows on either side
    multiply; an approved retry cancels nothing. Sorted by ``uf``,
    ``forma_pagamento``, ``data_pedido``, ascending, NULLs first, strings by
    UTF-8 bytes.

    A missing input column fails here, while the plan is built; the error is
    logged and re-raised.
    """
    try:
        return without_tie_column(sort_report(report_rows(orders, payments, year, time_zone=time_zone)))
    except Exception as error:
        logger.error("Could not build the report for %d (%s): %s", year, time_zone, error)
        raise


def projected_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The five report columns for every order-payment pair, before any filter.

    With so few columns the payments of one large order compress to almost
    nothing, and adaptive execution does not see them; they are sliced here, by
    a hash of the whole payment row.
    """
    orders = with_order_total(orders).select("id_pedido", "uf", "valor_total", "data_criacao")
    hot = find_hot_keys(payments, "id_pedido")
    payments = payments.select("id_pedido", "forma_pagamento", row_fingerprint(*payments.columns).alias(TIE_COLUMN))
    return without_tie_column(report_columns(join_payments(orders, payments, payments_hot=hot)))


def full_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order row joined to every payment row of the same id, all columns.

    Columns: ``id_pedido`` once, the order's six other columns, then the
    payment's five other columns.
    """
    return join_payments(orders, payments)


__all__ = [
    "DEFAULT_YEAR",
    "declined_legitimate_report",
    "full_pairs",
    "prepare_orders",
    "prepare_payments",
    "projected_pairs",
    "report_rows",
]
