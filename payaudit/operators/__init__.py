"""DataFrame operators of the report: filters, the skew-aware join, sort,
top-k preview and global positions."""

from payaudit.operators.positions import with_positions
from payaudit.operators.report import (
    TIE_COLUMN,
    created_in_year,
    declined_legitimate,
    join_payments,
    preview,
    report_columns,
    sort_report,
    sorted_with_positions,
    with_order_total,
    without_tie_column,
)
from payaudit.operators.summary import (
    busiest_orders,
    declined_share_by_method_month,
    summary_by_state,
)
from payaudit.operators.skew import (
    HotKey,
    find_hot_keys,
    salt_plan,
    skew_join,
)

__all__ = [
    "HotKey",
    "busiest_orders",
    "TIE_COLUMN",
    "created_in_year",
    "declined_share_by_method_month",
    "declined_legitimate",
    "find_hot_keys",
    "join_payments",
    "preview",
    "report_columns",
    "salt_plan",
    "skew_join",
    "sort_report",
    "sorted_with_positions",
    "summary_by_state",
    "with_order_total",
    "with_positions",
    "without_tie_column",
]
