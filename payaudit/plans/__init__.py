"""Composite queries and jobs: the report, the batch job, the backfill and the
table-backed entry points."""

from payaudit.plans.job import (
    backfill_report_years,
    format_preview,
    orders_files_to_parquet,
    payments_files_to_parquet,
    run_report_job,
    write_report,
)
from payaudit.plans.quarantine import load_with_quarantine
from payaudit.plans.report import (
    DEFAULT_YEAR,
    declined_legitimate_report,
    full_pairs,
    prepare_orders,
    prepare_payments,
    projected_pairs,
    report_rows,
)

__all__ = [
    "DEFAULT_YEAR",
    "backfill_report_years",
    "declined_legitimate_report",
    "format_preview",
    "orders_files_to_parquet",
    "payments_files_to_parquet",
    "full_pairs",
    "load_with_quarantine",
    "prepare_orders",
    "prepare_payments",
    "projected_pairs",
    "report_rows",
    "run_report_job",
    "write_report",
]
