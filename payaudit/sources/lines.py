"""Strict judgement of single delivered lines: the record they hold, or what is wrong.

Spark's own strict readers let some malformed lines pass: a JSON array, text
after a JSON object, an epoch number or a bare year given as a timestamp. The
column expressions here close these gaps. They name the first malformed column,
so that a load can set a line aside with its reason.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from payaudit.schemas import FRAUD_ASSESSMENT, ORDERS, PAYMENTS

CORRUPT = "_corrupt_record"

#: How a value of each type must be written, besides being a possible value.
WRITTEN_AS = {
    FloatType(): r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf(inity)?)$",
    LongType(): r"^[+-]?[0-9]+$",
    TimestampType(): (
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?"
        r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
    ),
}


def as_text(schema: StructType) -> StructType:
    """``schema`` with every column a text, and a place for lines that do not fit."""
    texts = [StructField(field.name, StringType()) for field in schema]
    return StructType([*texts, StructField(CORRUPT, StringType())])


def columns_of(schema: StructType) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


def first_named(conditions: list[tuple[Column, str]]) -> Column:
    """The name beside the first condition that holds, else null."""
    return reduce(
        lambda rest, named: F.when(named[0], F.lit(named[1])).otherwise(rest),
        reversed(conditions),
        F.lit(None).cast("string"),
    )


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def judged(whole: Column, malformed: Column, record: Column) -> Column:
    whole = F.coalesce(whole, F.lit(False))
    return F.struct(whole.alias("whole"), F.when(whole, malformed).alias("column"), record.alias("record"))


def judge_order_line(line: Column, *, sep: str = ";", time_zone: str = "UTC") -> Column:
    """A struct on one data line of an order file.

    ``whole``: the line has seven fields; ``column``: the first column whose
    value does not fit its type, or null; ``record``: the order. The line is
    well formed when it is whole and ``column`` is null.
    """
    options = {"sep": sep, "escape": '"', "timeZone": time_zone, "columnNameOfCorruptRecord": CORRUPT}

    def verdict(line_as: Column) -> Column:
        text, record = line_as["text"], line_as["record"]
        malformed = [
            (
                text[field.name].isNotNull()
                & (record[field.name].isNull() | ~text[field.name].rlike(WRITTEN_AS[field.dataType])),
                field.name,
            )
            for field in ORDERS
            if field.dataType in WRITTEN_AS
        ]
        return judged(text[CORRUPT].isNull() & (F.trim(line) != ""), first_named(malformed), record)

    text = F.from_csv(line, columns_of(as_text(ORDERS)), options)
    record = F.from_csv(line, columns_of(ORDERS), options)
    return with_value(F.struct(text.alias("text"), record.alias("record")), verdict)


def stands_alone(line: Column) -> Column:
    """Whether nothing follows the JSON value that ``line`` begins with.

    A parser stops at the end of the first value. In brackets the line is an array of
    one value, unless more follows; what closes that array itself does not parse in braces.
    """
    in_brackets = F.concat(F.lit("["), line, F.lit("]"))
    in_braces = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), "line string")
    # The count knows standard JSON only; the reader also takes NaN and single quotes.
    values = F.coalesce(F.json_array_length(in_brackets), F.size(F.from_json(in_brackets, "array<string>")))
    return (values == 1) & (~line.contains("]") | in_braces["line"].isNotNull())


def instant(text: Column, time_zone: str) -> Column:
    """The instant that ``text`` gives in one of the accepted forms, else null."""
    time = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    zoned = F.when(time.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"), time).otherwise(
        F.concat(time, F.lit(f" {time_zone}"))
    )
    return F.when(text.rlike(WRITTEN_AS[TimestampType()]), zoned.try_cast("timestamp"))


def judge_payment_line(line: Column, *, time_zone: str = "UTC") -> Column:
    """A struct on one line of a payment file, as ``judge_order_line`` gives it.

    ``whole``: the line is one complete JSON object and nothing else. The fields
    of the fraud assessment count as part of it.
    """
    options = {"columnNameOfCorruptRecord": CORRUPT}
    instants = {field.name for field in PAYMENTS if isinstance(field.dataType, TimestampType)}
    read_as = [StructField(f.name, StringType()) if f.name in instants else f for f in PAYMENTS]

    def column_at_fault(record: Column) -> Column:
        def name(text: Column) -> Column:
            parts, fraud = F.from_json(text["avaliacao_fraude"], as_text(FRAUD_ASSESSMENT)), record["avaliacao_fraude"]
            wrong = {field: record[field].isNull() for field in PAYMENTS.names}
            for part in FRAUD_ASSESSMENT.names:
                wrong["avaliacao_fraude"] |= parts[part].isNotNull() & fraud[part].isNull()
            return first_named([(text[field].isNotNull() & found, field) for field, found in wrong.items()])

        return with_value(F.from_json(line, as_text(PAYMENTS), options), name)

    def verdict(read: Column) -> Column:
        values = {name: instant(read[name], time_zone) if name in instants else read[name] for name in PAYMENTS.names}
        return with_value(F.struct(*[value.alias(name) for name, value in values.items()]), lambda r: check(read, r))

    def check(read: Column, record: Column) -> Column:
        unfit = reduce(Column.__or__, [read[i].isNotNull() & record[i].isNull() for i in instants], read[CORRUPT].isNotNull())
        # Only a line that does not fit is read again, for the name of the column.
        malformed = F.when(unfit, column_at_fault(record))
        whole = line.rlike(r"^\s*\{") & ~(unfit & malformed.isNull()) & stands_alone(line)
        return judged(whole, malformed, record)

    return with_value(F.from_json(line, StructType([*read_as, StructField(CORRUPT, StringType())]), options), verdict)


def well_formed(judgement: Column) -> Column:
    return judgement["whole"] & judgement["column"].isNull()


def record_or_error(judgement: Column, line: Column) -> Column:
    """The record of a well-formed line; any other line fails the job."""

    def check(found: Column) -> Column:
        reason = F.coalesce(F.concat(F.lit("column "), found["column"]), F.lit("not one whole record"))
        return F.when(well_formed(found), found["record"]).otherwise(
            F.raise_error(F.concat(F.lit("[MALFORMED_RECORD_IN_PARSING] "), reason, F.lit(": "), line))
        )

    return with_value(judgement, check)
