"""Batch jobs that write the report: from delivered files, from tables, per year.

The job reads each input once: the report's rows are cached, and the preview and
the write both use them. The preview is computed before the output folder is touched: every
malformed record the report reads fails the job while the previous report is
still intact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payaudit.functions.columns import order_total, year_bounds
from payaudit.operators.report import (
    TIE_COLUMN,
    join_payments,
    preview,
    report_sort_order,
    sort_report,
    without_tie_column,
)
from payaudit.plans.report import (
    DEFAULT_YEAR,
    prepare_payments,
    report_rows,
)
from payaudit.schemas import REPORT, REPORT_COLUMNS
from payaudit.sources.files import read_orders_csv, read_payments_json
from payaudit.sources.sinks import overwrite_parquet

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def format_preview(rows: list[Row]) -> str:
    """The preview rows as a text table in the style of ``DataFrame.show``, values whole."""
    header = REPORT_COLUMNS
    cells = [[("NULL" if r[c] is None else str(r[c])) for c in header] for r in rows]
    widths = [max([len(h)] + [len(row[i]) for row in cells]) for i, h in enumerate(header)]
    border = "+" + "+".join("-" * w for w in widths) + "+"

    def line(values):
        return "|" + "|".join(v.ljust(w) for v, w in zip(values, widths)) + "|"

    return "\n".join([border, line(header), border, *[line(row) for row in cells], border])


def write_report(
    orders: DataFrame,
    payments: DataFrame,
    output_path: str,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = "UTC",
    preview_rows: int = PREVIEW_ROWS,
    show_preview: bool = True,
    parse_all: bool = False,
) -> list[Row]:
    """Build the year's report, show its first rows, overwrite ``output_path`` with it.

    With ``parse_all``, meant for text files, a malformed order of any year fails
    the run. Returns the preview rows, printed as a table unless ``show_preview`` is
    false. Part files, taken in name order, hold the rows in report order.
    Cached data is released whatever happens.
    """
    rows = report_rows(orders, payments, year, time_zone=time_zone, parse_all=parse_all)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The top-k reads every report row, so it also parses every input
        # record the report needs, before anything is written.
        top = preview(rows, preview_rows).drop("posicao").collect() if preview_rows > 0 else []
        if preview_rows <= 0:
            rows.count()
        logger.info("First %d report rows:\n%s", len(top), format_preview(top))
        if show_preview:
            print(format_preview(top))
        overwrite_parquet(without_tie_column(sort_report(rows)), output_path)
        return top
    finally:
        rows.unpersist()


def run_report_job(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    output_path: str,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = "UTC",
    sep: str = ";",
    header: bool = True,
    preview_rows: int = PREVIEW_ROWS,
    show_preview: bool = True,
) -> list[Row]:
    """The whole job: delivered order CSV and payment JSON files in, Parquet report out.

    Reads both inputs with their declared schemas (warning on empty ones),
    builds the ``year`` report, shows its first ``preview_rows`` rows and
    overwrites ``output_path``. Any failure is logged and re-raised; a
    malformed input record fails the job before the output is touched.
    """
    logger.info("Report job for %d started.", year)
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true":
        logger.warning(
            "Adaptive query execution is off: join strategies are not revised from"
            " measured sizes and skewed partitions are not split at run time."
        )
    try:
        orders = read_orders_csv(spark, orders_path, sep=sep, header=header, time_zone=time_zone)
        payments = read_payments_json(spark, payments_path, time_zone=time_zone)
        top = write_report(
            orders,
            payments,
            output_path,
            year=year,
            time_zone=time_zone,
            preview_rows=preview_rows,
            show_preview=show_preview,
            parse_all=True,
        )
        logger.info("Report job for %d finished.", year)
        return top
    except Exception as error:
        logger.error("Report job for %d failed: %s", year, error)
        raise


def orders_files_to_parquet(
    spark: SparkSession,
    orders_path: str,
    output_path: str,
    *,
    sep: str = ";",
    header: bool = True,
    time_zone: str = "UTC",
) -> None:
    """Land delivered order CSV files as a Parquet table, replacing ``output_path``.

    Reads with the declared schema (every column, so any malformed record
    fails the job), warns when the input is empty. Landing a delivery once
    lets later reports read columns selectively with pushed-down filters
    instead of parsing gzip text, which one task per file must do.
    """
    try:
        orders = read_orders_csv(spark, orders_path, sep=sep, header=header, time_zone=time_zone)
        overwrite_parquet(orders, output_path)
    except Exception as error:
        logger.error("Landing orders from '%s' failed: %s", orders_path, error)
        raise


def payments_files_to_parquet(
    spark: SparkSession, payments_path: str, output_path: str, *, time_zone: str = "UTC"
) -> None:
    """Land delivered payment JSON Lines files as a Parquet table, replacing ``output_path``.

    The fraud assessment stays a nested struct. See :func:`orders_files_to_parquet`.
    """
    try:
        payments = read_payments_json(spark, payments_path, time_zone=time_zone)
        overwrite_parquet(payments, output_path)
    except Exception as error:
        logger.error("Landing payments from '%s' failed: %s", payments_path, error)
        raise


def _year_of(column: str, years: list[int], time_zone: str):
    # The calendar year as a chain of literal ranges: exact in any session
    # time zone, and the whole span reaches the scan as one pushed range.
    expr = None
    for y in years:
        start, end = year_bounds(y, time_zone)
        cond = (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
        expr = F.when(cond, F.lit(y)) if expr is None else expr.when(cond, F.lit(y))
    return expr


def backfill_report_years(
    orders: DataFrame,
    payments: DataFrame,
    output_root: str,
    years: Iterable[int],
    *,
    time_zone: str = "UTC",
) -> None:
    """Write each year's report to its own folder ``<output_root>/ano=<year>``.

    All years are computed in one pass (one scan, one join, one sort) and
    written with dynamic partition overwrite, which replaces the folders of
    the years written and leaves other years alone. Requested years that now
    have no rows are reset to an empty report afterwards, so they keep no
    stale rows; a run that fails leaves every folder as it was. Reading
    ``output_root`` back gives the reports with an ``ano`` column.
    """
    years = sorted(set(years))
    if not years:
        return
    spark = orders.sparkSession
    first, _ = year_bounds(years[0], time_zone)
    _, last = year_bounds(years[-1], time_zone)
    span = (F.col("data_criacao") >= F.lit(first)) & (F.col("data_criacao") < F.lit(last))
    year_column = _year_of("data_criacao", years, time_zone)
    orders_span = (
        orders.where(span)
        .withColumn("valor_total", order_total())
        .select("id_pedido", "uf", "valor_total", "data_criacao", year_column.alias("ano"))
        .where(F.col("ano").isNotNull())
    )
    qualifying = prepare_payments(payments)
    joined = join_payments(orders_span, qualifying)
    rows = joined.select(
        "ano",
        "id_pedido",
        "uf",
        "forma_pagamento",
        "valor_total",
        F.col("data_criacao").alias("data_pedido"),
        TIE_COLUMN,
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # At most one row per requested year; this also reads every input
        # record the report needs before anything is written.
        present = {r["ano"] for r in rows.select("ano").distinct().collect()}
        ordered = rows.orderBy(F.col("ano").asc(), *report_sort_order(rows))
        logger.info("Backfilling the report for %s into '%s'.", years, output_root)
        (
            without_tie_column(ordered)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano")
            .parquet(output_root)
        )
    finally:
        rows.unpersist()
    empty = spark.createDataFrame([], REPORT)
    for y in years:
        if y not in present:
            overwrite_parquet(empty, f"{output_root.rstrip('/')}/ano={y}")


__all__ = [
    "PREVIEW_ROWS",
    "backfill_report_years",
    "format_preview",
    "orders_files_to_parquet",
    "payments_files_to_parquet",
    "run_report_job",
    "write_report",
]
