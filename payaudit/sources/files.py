"""Readers for delivered order (CSV) and payment (JSON Lines) files.

Both read every file directly inside the given folder (or the single given file)
line by line against the declared schema, without an inference pass, and fail the
job on the first malformed line: see ``payaudit.sources.lines`` for what counts as
one. Gzip files are recognised by their ``.gz`` name. Timestamps without an offset
are read in ``time_zone`` (UTC by default), independent of the session zone.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.sources.lines import judge_order_line, judge_payment_line, record_or_error

logger = logging.getLogger(__name__)

#: Characters that no line holds: read with them, a CSV line is one field.
NO_SEPARATOR, NO_QUOTE = "\u0001", "\u0000"


def warn_if_empty(df: DataFrame, what: str, path: str) -> bool:
    """Log a warning when ``df`` has no rows; never fails. Returns emptiness.

    ``isEmpty`` stops at the first row, so the check costs one small task.
    """
    empty = df.isEmpty()
    if empty:
        logger.warning("The %s input at '%s' holds no rows.", what, path)
    return empty


def records(lines: DataFrame, judgement: Column) -> DataFrame:
    """The records of ``lines`` (one text column, ``value``); malformed ones fail the job."""
    # Unfolded by a generator, a line is parsed once: filters on the columns stay above it.
    return lines.select(F.inline(F.array(record_or_error(judgement, F.col("value")))))


def order_lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """The data lines (``value``) of order files: all but each file's header."""
    if not header:
        return spark.read.text(path)
    reader = spark.read.schema("value string").option("header", True).option("enforceSchema", True)
    lines = reader.option("sep", NO_SEPARATOR).option("quote", NO_QUOTE).csv(path)
    # That reader drops headers but passes over blank lines, so these are sought apart.
    return lines.unionByName(spark.read.text(path).filter(F.trim("value") == ""))


def read_orders_csv(
    spark: SparkSession,
    path: str,
    *,
    warn_empty: bool = True,
    sep: str = ";",
    header: bool = True,
    time_zone: str = "UTC",
) -> DataFrame:
    """Orders from delivered CSV files.

    Fields bind to the seven columns by position; header names are not
    checked. Empty fields are NULL; text is kept as is (no trimming); a
    double-quoted field may hold the separator, backslashes, and quotes written
    twice. Warns when there are no rows, unless told not to.
    """
    judgement = judge_order_line(F.col("value"), sep=sep, time_zone=time_zone)
    orders = records(order_lines(spark, path, header), judgement)
    if warn_empty:
        warn_if_empty(orders, "orders", path)
    return orders


def read_payments_json(
    spark: SparkSession, path: str, *, warn_empty: bool = True, time_zone: str = "UTC"
) -> DataFrame:
    """Payments from delivered JSON Lines files.

    Keys bind by exact, case-sensitive name; missing keys and JSON nulls give
    NULL and unknown keys are ignored. A number given for a text field is
    kept as its text. Warns when there are no rows, unless told not to.
    """
    payments = records(spark.read.text(path), judge_payment_line(F.col("value"), time_zone=time_zone))
    if warn_empty:
        warn_if_empty(payments, "payments", path)
    return payments
