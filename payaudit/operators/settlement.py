"""What customers paid in the end: orders settled against payments, and the methods
they turned to after a refusal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payaudit.functions.columns import declined_and_legitimate, order_total

#: Amounts of this size or more cannot be real and count as unknown.
MAX_AMOUNT = 1e15
MONEY = "decimal(38,2)"


def in_cents(amount: Column) -> Column:
    """An amount rounded to cents, halves away from zero.

    NaN, infinite and impossibly large amounts become NULL.
    """
    amount = amount.cast("double")
    return F.when(F.abs(amount) < MAX_AMOUNT, F.round(amount.cast("decimal(38,18)"), 2)).cast(MONEY)


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's value against what was paid for it.

    One row per ``id_pedido`` of ``orders``. ``valor_pedido`` is the order's total
    in cents, NULL if unknown or if rows of the order disagree; ``aprovados``
    counts its approved payments, repeated rows once, and ``valor_pago`` sums them:
    0 without any, NULL if one of the amounts is unknown. ``diferenca`` is paid
    minus due, so positive means charged too much. Both sides are reduced to one
    row per order before they meet, so an order with very many payments costs the
    join no more than any other.
    """
    totals = orders.where("id_pedido IS NOT NULL").select("id_pedido", in_cents(order_total()).alias("total"))
    due = totals.groupBy("id_pedido").agg(F.min("total").alias("low"), F.max("total").alias("high"))
    approved = payments.where("status AND id_pedido IS NOT NULL").distinct()
    amount = in_cents(F.col("valor_pagamento"))
    paid = approved.groupBy("id_pedido").agg(
        F.count("*").alias("n"), F.count(amount).alias("known"), F.sum(amount).alias("paid")
    )
    value = F.when(F.col("low") == F.col("high"), F.col("low"))
    total_paid = F.when(F.col("n").isNull(), F.lit(0)).when(F.col("known") == F.col("n"), F.col("paid"))
    return due.join(paid, "id_pedido", "left").select(
        "id_pedido", value.alias("valor_pedido"), F.coalesce("n", F.lit(0)).cast("long").alias("aprovados"),
        total_paid.cast(MONEY).alias("valor_pago"), (total_paid - value).cast(MONEY).alias("diferenca"),
    )


def method_after_decline(payments: DataFrame) -> DataFrame:
    """Which method follows a legitimate payment that was declined, and how it fares.

    A refusal's next attempts are all payments of the same order at the first later
    time; repeated rows count once. Per ``forma_recusada``, ``tentou`` (whether
    there was a next attempt) and ``forma_seguinte``: ``casos`` counts the pairs of
    refusal and next attempt, or the refusals that none followed, and ``aprovados``
    the pairs whose next attempt was approved.

    Payments are first counted per order, time and method. Times are put in order
    within a day, and days within an order, so that an order with a large share of
    all payments is spread over tasks.
    """
    refused = F.coalesce(declined_and_legitimate(), F.lit(False))
    day = F.expr("unix_micros(hora) DIV 86400000000")
    counts = (
        payments.where("id_pedido IS NOT NULL AND data_processamento IS NOT NULL")
        .distinct()
        .groupBy("id_pedido", F.col("data_processamento").alias("hora"), F.col("forma_pagamento").alias("forma"))
        .agg(F.count("*").alias("tentativas"), F.count_if("status").alias("aprovadas"), F.count_if(refused).alias("recusas"))
    )
    times = counts.select("id_pedido", "hora", day.alias("dia")).distinct()
    days = times.groupBy("id_pedido", "dia").agg(F.min("hora").alias("primeira"))
    next_days = days.select(
        "id_pedido", "dia", F.lead("primeira").over(Window.partitionBy("id_pedido").orderBy("dia")).alias("outro_dia")
    )
    same_day = F.lead("hora").over(Window.partitionBy("id_pedido", "dia").orderBy("hora"))
    followed = times.withColumn("mesmo_dia", same_day).join(next_days, ["id_pedido", "dia"]).select(
        "id_pedido", "hora", F.coalesce("mesmo_dia", "outro_dia").alias("seguinte")
    )
    refusals = counts.where("recusas > 0").join(followed, ["id_pedido", "hora"]).select(
        "id_pedido", F.col("seguinte").alias("hora"), F.col("forma").alias("forma_recusada"), "recusas"
    )
    attempts = counts.select("id_pedido", "hora", F.col("forma").alias("forma_seguinte"), "tentativas", "aprovadas")
    return (
        refusals.join(attempts, ["id_pedido", "hora"], "left")
        .groupBy("forma_recusada", F.col("hora").isNotNull().alias("tentou"), "forma_seguinte")
        .agg(
            F.sum(F.col("recusas") * F.coalesce("tentativas", F.lit(1))).alias("casos"),
            F.sum(F.col("recusas") * F.coalesce("aprovadas", F.lit(0))).alias("aprovados"),
        )
    )


__all__ = ["in_cents", "method_after_decline", "reconcile_payments"]
