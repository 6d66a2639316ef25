"""Column expressions used by the report's operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and can be pushed down to the scan where Spark supports it.
"""

from payaudit.functions.columns import (
    declined_and_legitimate,
    in_calendar_year,
    order_total,
    row_fingerprint,
    year_bounds,
)

__all__ = [
    "declined_and_legitimate",
    "in_calendar_year",
    "order_total",
    "row_fingerprint",
    "year_bounds",
]
