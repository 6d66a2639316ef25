"""Countable properties of texts as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[.,;:!?]"
UPPER = r"\p{Lu}"
WINDOW_WORDS = 5


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    Inside a lambda Spark would otherwise evaluate it again for every element.
    """
    return F.transform(F.array(value), use)[0]


def count_matches(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a pattern of one character."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of ``window`` words found more than once.

    Every window is hashed and the hashes are sorted with their positions, so
    that equal windows are neighbours. Each repeated window then adds the words
    that the one before it does not cover.
    """

    def covered(starts: Column) -> Column:
        # The last window counts whole, each other one up to its successor.
        steps = F.transform(
            F.slice(starts, 2, F.size(starts) - 1), lambda s, i: F.least(s - starts[i], F.lit(window))
        )
        return F.aggregate(steps, F.lit(window), lambda total, step: total + step)

    def positions(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, i: ((i > 0) & (F.get(ordered, i - 1)["hash"] == x["hash"]))
            | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(F.sort_array(placed), lambda ordered: bind(positions(ordered), covered))
        )

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    return bind(
        words,
        lambda w: F.when(F.size(w) <= window, 0).otherwise(bind(hashed(w), count)),
    ).cast("long")


def with_text_statistics(documents: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """``documents`` with a struct column ``into`` counting what each whole text holds.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``, ``n_marks``
    and ``n_upper``: symbols, punctuation and upper-case letters; ``n_lines``:
    lines with a word; ``n_dup_lines``: those equal to an earlier line;
    ``n_repeat_words``: see ``repeated_words``; ``n_distinct_words``. A null text
    counts as empty and has zeros. An existing column named ``into`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_matches(value, SYMBOLS).alias("n_symbols"),
            count_matches(value, MARKS).alias("n_marks"),
            count_matches(value, UPPER).alias("n_upper"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        )

    words = F.array_remove(F.split(value, WHITE_SPACE), "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.withColumn(into, bind(words, lambda w: bind(lines, lambda n: counts(w, n))))
