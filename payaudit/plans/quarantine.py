"""Load delivered lines into tables and set malformed ones aside.

A strict read stops a whole load at one bad line. Here every well-formed line
becomes a row of the orders or the payments table, and every malformed one a row
of a quarantine table that says where the line came from and which column is at
fault, so that it can be corrected and delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.sources.lines import judge_order_line, judge_payment_line, well_formed
from payaudit.sources.sinks import overwrite_parquet


def judged_lines(lines: DataFrame, judgement: Column) -> DataFrame:
    """``lines`` (arquivo, linha, texto) with ``judgement``, computed once for each line."""
    return lines.select("arquivo", "linha", "texto", F.explode(F.array(judgement)).alias("judgement"))


def load_with_quarantine(
    order_lines: DataFrame,
    payment_lines: DataFrame,
    output: str,
    *,
    sep: str = ";",
    time_zone: str = "UTC",
) -> DataFrame:
    """Write the tables ``pedidos``, ``pagamentos`` and ``quarentena`` under ``output``.

    The lines are those of delivered files: file name (``arquivo``), number from 1
    (``linha``) and text (``texto``). An order file's first line is its header and
    is left out. Each other line gives one row in exactly one of the tables. What
    an earlier load wrote there is replaced, table by table. Returns the quarantine:
    ``arquivo``, ``linha``, ``texto`` and ``coluna``, the first malformed column, or
    null where the line is not one whole record.
    """
    line = F.col("texto")
    orders = judged_lines(
        order_lines.filter("linha > 1"), judge_order_line(line, sep=sep, time_zone=time_zone)
    )
    payments = judged_lines(payment_lines, judge_payment_line(line, time_zone=time_zone))
    good = F.coalesce(well_formed(F.col("judgement")), F.lit(False))
    for name, judged in (("pedidos", orders), ("pagamentos", payments)):
        overwrite_parquet(judged.filter(good).select("judgement.record.*"), f"{output}/{name}")
    malformed = [
        judged.filter(~good).select("arquivo", "linha", "texto", F.col("judgement.column").alias("coluna"))
        for judged in (orders, payments)
    ]
    overwrite_parquet(malformed[0].unionByName(malformed[1]), f"{output}/quarentena")
    return order_lines.sparkSession.read.parquet(f"{output}/quarentena")
