"""Summaries: report totals per state and method, busiest orders, and the
share of declines judged legitimate per method and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Totals are summed exactly as DECIMAL with this many decimal places, so they
# do not depend on the order in which partitions are added up.
TOTAL_SCALE = 6


def summary_by_state(report: DataFrame) -> DataFrame:
    """Report rows, distinct orders and total value per (uf, forma_pagamento).

    ``valor_total`` is the exact sum of the rows' totals, each rounded to
    six decimal places, as DECIMAL(38, 6): a DOUBLE sum would change in its
    last digits with the partitioning. ``fora_do_total`` counts the rows whose
    total is NaN or too large for that type; the sum leaves them out. Counts and sums are combined map-side
    before the shuffle, so a state or method holding most rows costs one
    partial row per task; the distinct order count first reduces rows to
    distinct (group, order) pairs, also map-side. Sorted like the report
    (NULLs first, strings by bytes).
    """
    exact_total = F.col("valor_total").try_cast(f"decimal(38,{TOTAL_SCALE})")
    return (
        report.groupBy("uf", "forma_pagamento")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct("id_pedido").alias("pedidos"),
            F.try_sum(exact_total).cast(f"decimal(38,{TOTAL_SCALE})").alias("valor_total"),
            F.count_if(F.col("valor_total").isNotNull() & exact_total.isNull()).alias("fora_do_total"),
        )
        .orderBy(F.col("uf").asc_nulls_first(), F.col("forma_pagamento").asc_nulls_first())
    )


def busiest_orders(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most report rows (declined-but-legitimate attempts).

    Per ``id_pedido``: ``tentativas`` (report rows), ``formas`` (distinct
    payment methods) and ``valor_total`` (the largest order total among its
    rows), ranked by attempts, most first, then by id. Counting is combined
    map-side, so an order holding a large share of the rows costs one partial
    row per task; the ranking is a top-k, never a full sort.
    """
    per_order = report.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("tentativas"),
        F.count_distinct("forma_pagamento").alias("formas"),
        F.max("valor_total").alias("valor_total"),
    )
    order = [F.col("tentativas").desc(), F.col("id_pedido").asc()]
    top = per_order.orderBy(*order).limit(k)
    return top.withColumn(
        "posicao", F.row_number().over(Window.orderBy(*order)).cast("long")
    )


def declined_share_by_method_month(payments: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Per payment method and month of processing: how many declines were false alarms.

    Columns: ``forma_pagamento``; ``mes``, the first day of the month of
    ``data_processamento`` in ``time_zone`` (NULL when the date is unknown);
    ``recusados``, the declined attempts (status false; an unknown status is
    not a decline); ``recusados_legitimos``, those the fraud assessment judged
    legitimate (fraude false); ``parcela``, the second over the first.
    Counting is combined map-side, so a method or month holding most rows
    costs one partial row per task. The month does not depend on the
    session's time zone.
    """
    session_zone = payments.sparkSession.conf.get("spark.sql.session.timeZone")
    local_time = F.convert_timezone(
        F.lit(session_zone), F.lit(time_zone), F.col("data_processamento").cast("timestamp_ntz")
    )
    declined = payments.where(F.col("status") == F.lit(False)).select(
        "forma_pagamento",
        F.trunc(F.to_date(local_time), "month").alias("mes"),
        (F.col("avaliacao_fraude").getField("fraude") == F.lit(False)).alias("legitimo"),
    )
    counts = declined.groupBy("forma_pagamento", "mes").agg(
        F.count(F.lit(1)).alias("recusados"),
        F.count_if(F.col("legitimo")).alias("recusados_legitimos"),
    )
    return counts.withColumn(
        "parcela", F.col("recusados_legitimos").cast("double") / F.col("recusados")
    ).orderBy(F.col("forma_pagamento").asc_nulls_first(), F.col("mes").asc_nulls_first())
