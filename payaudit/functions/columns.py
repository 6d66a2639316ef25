"""Scalar column expressions of the declined-but-legitimate report."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_total(price: str = "valor_unitario", quantity: str = "quantidade") -> Column:
    """Unit price times quantity as DOUBLE, unrounded.

    The 32-bit price is widened to DOUBLE before multiplying, so the result is
    the same whatever the session's ANSI setting (19.99f x 3 gives
    59.96999931335449). A NULL operand gives NULL; zero and negative
    quantities pass through.
    """
    return F.col(price).cast("double") * F.col(quantity)


def year_bounds(year: int, time_zone: str = "UTC") -> tuple[datetime, datetime]:
    """The half-open range of instants [start, end) of a local calendar year."""
    zone = ZoneInfo(time_zone)
    return datetime(year, 1, 1, tzinfo=zone), datetime(year + 1, 1, 1, tzinfo=zone)


def in_calendar_year(column: str, year: int, time_zone: str = "UTC") -> Column:
    """True when the timestamp falls in the calendar year of the given zone.

    Written as a range of two literal instants rather than ``year(ts) = y``:
    the range reaches the Parquet scan as pushed filters (row groups outside
    the year are skipped) and does not depend on the session time zone. Both
    ends of the year are kept; NULL timestamps drop.
    """
    start, end = year_bounds(year, time_zone)
    ts = F.col(column)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def declined_and_legitimate(
    status: str = "status", assessment: str = "avaliacao_fraude"
) -> Column:
    """Payment declined (status false) although judged legitimate (fraude false).

    Unknown is not false: a NULL status, a NULL fraude or a missing
    assessment evaluates to NULL, which a filter drops. The score is never
    consulted.
    """
    return (F.col(status) == F.lit(False)) & (
        F.col(assessment).getField("fraude") == F.lit(False)
    )


def row_fingerprint(*columns: str) -> Column:
    """A deterministic 64-bit hash of a row's values.

    Used to spread rows that share a join key or a sort key over several
    tasks. It is recomputed identically when a lost task is re-run, unlike
    ``rand()`` or ``monotonically_increasing_id()``.
    """
    return F.xxhash64(*[F.col(c) for c in columns])
