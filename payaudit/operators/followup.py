"""What became of orders and customers after a legitimate payment was declined."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.operators.report import created_in_year, declined_legitimate


def order_recovery(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Whether each refused order of the year was paid later after all.

    One row per ``id_pedido`` created in ``year`` (UTC) with a refusal, a payment
    declined although judged legitimate: ``recusas`` counts them,
    ``primeira_recusa`` is the earliest one's time, ``aprovado_em`` the earliest
    approval strictly after it, and ``recuperado`` tells whether there is one.
    Refusals without a time are counted; an order with no other kind has no
    first refusal and is not recovered.
    """
    ids = created_in_year(orders, year).select("id_pedido")
    refused = (
        declined_legitimate(payments)
        .groupBy("id_pedido")
        .agg(F.count("*").alias("recusas"), F.min("data_processamento").alias("primeira_recusa"))
        .join(ids, "id_pedido", "left_semi")
    )
    # Times of approvals are reduced to distinct ones before they are joined.
    approved = payments.where("status").select("id_pedido", "data_processamento").distinct()
    later = (
        approved.join(refused.select("id_pedido", "primeira_recusa"), "id_pedido")
        .where("data_processamento > primeira_recusa")
        .groupBy("id_pedido")
        .agg(F.min("data_processamento").alias("aprovado_em"))
    )
    return refused.join(later, "id_pedido", "left").withColumn("recuperado", F.col("aprovado_em").isNotNull())


def customers_after_decline(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How many orders each customer placed after a legitimate payment was declined.

    One row per ``id_cliente`` with a refused order: ``pedidos_recusados`` counts
    these, ``primeiro_recusado`` is the earliest one's date, and
    ``pedidos_depois`` counts the customer's orders dated strictly after it. An
    order is dated by the earliest of its rows; repeated rows change nothing.
    """
    placed = (
        orders.where("id_cliente IS NOT NULL AND id_pedido IS NOT NULL")
        .groupBy("id_cliente", "id_pedido")
        .agg(F.min("data_criacao").alias("data"))
    )
    refused_ids = declined_legitimate(payments).select("id_pedido").distinct()
    refused = (
        placed.join(refused_ids, "id_pedido", "left_semi")
        .groupBy("id_cliente")
        .agg(F.count("*").alias("pedidos_recusados"), F.min("data").alias("primeiro_recusado"))
    )
    return (
        placed.join(refused, "id_cliente")
        .groupBy("id_cliente", "pedidos_recusados", "primeiro_recusado")
        .agg(F.count_if(F.col("data") > F.col("primeiro_recusado")).alias("pedidos_depois"))
    )


def loose_id(order_id: Column) -> Column:
    """An id without spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(order_id), string.ascii_uppercase, string.ascii_lowercase)


def unmatched_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment ids that no order has, with the order they probably belong to.

    ``id_pagamento`` is the id and ``pagamentos`` its number of rows.
    ``candidatos`` counts the order ids that differ from it only in case (A-Z) or
    in spaces around them; ``id_pedido`` is that order id if there is just one.
    """
    known = orders.select("id_pedido").where("id_pedido IS NOT NULL").distinct()
    paid = payments.where("id_pedido IS NOT NULL").groupBy("id_pedido").agg(F.count("*").alias("pagamentos"))
    unmatched = paid.join(known, "id_pedido", "left_anti").withColumnRenamed("id_pedido", "id_pagamento")
    candidates = known.groupBy(loose_id(F.col("id_pedido")).alias("loose")).agg(
        F.count("*").alias("n"), F.min("id_pedido").alias("order")
    )
    return unmatched.join(candidates, loose_id(F.col("id_pagamento")) == F.col("loose"), "left").select(
        "id_pagamento", "pagamentos", F.coalesce("n", F.lit(0)).cast("long").alias("candidatos"),
        F.when(F.col("n") == 1, F.col("order")).alias("id_pedido"),
    )
