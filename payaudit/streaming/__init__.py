"""Structured Streaming form of the report."""

from payaudit.streaming.report_stream import (
    hot_orders_of_history,
    partitioned_orders_of_year,
    payments_stream,
    report_stream_rows,
    start_report_stream,
)

__all__ = [
    "hot_orders_of_history",
    "partitioned_orders_of_year",
    "payments_stream",
    "report_stream_rows",
    "start_report_stream",
]
