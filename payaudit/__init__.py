"""Declined-but-legitimate payment report on Apache Spark.

Finds the orders of a given year that had a payment declined even though the
fraud assessment judged it legitimate, from delivered order CSV and payment
JSON Lines files or from Parquet tables, and writes the sorted report as
Parquet. Every step is a Spark DataFrame transformation.
"""

from payaudit.plans import declined_legitimate_report, run_report_job, write_report
from payaudit.schemas import ORDERS, PAYMENTS, REPORT, REPORT_COLUMNS

__all__ = [
    "ORDERS",
    "PAYMENTS",
    "REPORT",
    "REPORT_COLUMNS",
    "declined_legitimate_report",
    "run_report_job",
    "write_report",
]
