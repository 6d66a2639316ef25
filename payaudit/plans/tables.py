"""Report jobs over the ``pedidos`` and ``pagamentos`` Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``<root>/pedidos.parquet`` and ``<root>/pagamentos.parquet``) and returns a
DataFrame. Jobs that write output do so under a fresh folder inside the
cluster's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from payaudit.operators.followup import (
    customers_after_decline,
    order_recovery,
    unmatched_payments,
)
from payaudit.operators.report import (
    created_in_year,
    declined_legitimate,
    preview,
    sorted_with_positions,
    with_order_total,
    without_tie_column,
)
from payaudit.operators.settlement import method_after_decline, reconcile_payments
from payaudit.operators.summary import (
    busiest_orders,
    declined_share_by_method_month,
    summary_by_state,
)
from payaudit.plans.job import backfill_report_years
from payaudit.plans.quarantine import load_with_quarantine
from payaudit.plans.report import (
    DEFAULT_YEAR,
    declined_legitimate_report,
    full_pairs,
    projected_pairs,
    report_rows,
)
from payaudit.schemas import REPORT
from payaudit.sources.sinks import overwrite_parquet
from payaudit.sources.tables import read_tables, table_path
from payaudit.sources.workspace import new_work_folder

SAO_PAULO = "America/Sao_Paulo"
BACKFILL_YEARS = (2023, 2024, 2025, 2026)


def orders_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Every order row, unchanged, plus ``valor_total`` (price widened to DOUBLE x quantity)."""
    orders, _ = read_tables(spark, root)
    return with_order_total(orders)


def orders_of_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Order rows created in ``year`` (UTC), all seven columns, repeats kept."""
    orders, _ = read_tables(spark, root)
    return created_in_year(orders, year)


def declined_legitimate_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows declined although judged legitimate, all six columns."""
    _, payments = read_tables(spark, root)
    return declined_legitimate(payments)


def all_order_payment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with every payment row of the same id, unfiltered."""
    orders, payments = read_tables(spark, root)
    return full_pairs(orders, payments)


def report_columns_of_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The five report columns for every order-payment pair, unfiltered."""
    orders, payments = read_tables(spark, root)
    return projected_pairs(orders, payments)


def report_of_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The sorted declined-but-legitimate report for ``year`` (UTC)."""
    orders, payments = read_tables(spark, root)
    return declined_legitimate_report(orders, payments, year)


def report_of_year_sao_paulo(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The report with the order's year taken in São Paulo local time."""
    orders, payments = read_tables(spark, root)
    return declined_legitimate_report(orders, payments, year, time_zone=SAO_PAULO)


def report_positions(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every report row with ``posicao``, its 1-based place in report order."""
    orders, payments = read_tables(spark, root)
    return sorted_with_positions(report_rows(orders, payments, year))


def report_first_rows(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 20
) -> DataFrame:
    """The first ``k`` report rows with ``posicao`` 1..k, as previewed by the job."""
    orders, payments = read_tables(spark, root)
    return preview(report_rows(orders, payments, year), k)


def report_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and payment method: report rows, distinct orders, total value."""
    orders, payments = read_tables(spark, root)
    return summary_by_state(without_tie_column(report_rows(orders, payments, year)))


def report_busiest_orders(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 20
) -> DataFrame:
    """The ``k`` orders of the year with the most declined-but-legitimate attempts."""
    orders, payments = read_tables(spark, root)
    return busiest_orders(without_tie_column(report_rows(orders, payments, year)), k)


def declined_share_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Per payment method and month (UTC): declines, those judged legitimate, their share."""
    _, payments = read_tables(spark, root)
    return declined_share_by_method_month(payments)


def recovery_of_refused_orders(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each order of the year's report, whether a later payment was approved, and when."""
    return order_recovery(*read_tables(spark, root), year)


def customers_lost_to_declines(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a legitimate payment declined, and how many orders they placed later."""
    return customers_after_decline(*read_tables(spark, root))


def payments_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids that no order has, with the order each probably belongs to."""
    return unmatched_payments(*read_tables(spark, root))


def orders_against_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every order's value, what was paid for it, and the difference."""
    return reconcile_payments(*read_tables(spark, root))


def methods_after_declines(spark: SparkSession, root: str) -> DataFrame:
    """Which payment method follows a declined legitimate payment, and how often it succeeds."""
    _, payments = read_tables(spark, root)
    return method_after_decline(payments)


def report_overwritten(spark: SparkSession, root: str) -> DataFrame:
    """Write the 2024 report, overwrite it with the 2025 report, read the folder back."""
    orders, payments = read_tables(spark, root)
    output = new_work_folder(spark, "report-overwrite")
    overwrite_parquet(declined_legitimate_report(orders, payments, 2024), output)
    overwrite_parquet(declined_legitimate_report(orders, payments, 2025), output)
    return spark.read.schema(REPORT).parquet(output)


def report_backfill(
    spark: SparkSession, root: str, years: tuple[int, ...] = BACKFILL_YEARS
) -> DataFrame:
    """Backfill one report folder per year, read back with an ``ano`` column."""
    orders, payments = read_tables(spark, root)
    output = new_work_folder(spark, "report-backfill")
    backfill_report_years(orders, payments, output, years)
    schema = StructType(REPORT.fields + [StructField("ano", IntegerType(), True)])
    return spark.read.schema(schema).parquet(output)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered lines kept in ``pedido_lines`` and ``pagamento_lines``; the malformed ones."""
    orders, payments = (spark.read.parquet(table_path(root, name)) for name in ("pedido_lines", "pagamento_lines"))
    return load_with_quarantine(orders, payments, new_work_folder(spark, "quarantine-load"))


__all__ = [
    "all_order_payment_pairs",
    "customers_lost_to_declines",
    "declined_legitimate_payment_rows",
    "declined_share_per_month",
    "methods_after_declines",
    "orders_against_payments",
    "orders_of_year",
    "orders_with_total",
    "payments_without_order",
    "quarantined_lines",
    "recovery_of_refused_orders",
    "report_backfill",
    "report_busiest_orders",
    "report_columns_of_all_pairs",
    "report_first_rows",
    "report_of_year",
    "report_of_year_sao_paulo",
    "report_overwritten",
    "report_positions",
    "report_summary",
]
