"""Finding licence texts by digest.

A text is brought to a canonical form in which the variants of a licence are
equal, and its digest is looked up among those of known licences. Whole texts
are looked up, and so is each line, since a notice is a whole text of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.llm.text_statistics import bind

#: Spellings and signs that licences use for the same thing.
EQUIVALENT = {
    "licence": "license",
    "organisation": "organization",
    "noncommercial": "non commercial",
    "whilst": "while",
    "http ": "https ",
}
#: Words that follow "copyright" or the list mark "(c)" where a licence's own
#: sentence is wrapped, rather than the year or holder of a copyright statement.
SENTENCE_WORDS = (
    "also|and|are|disclaimers?|doctrines|holders?|if|including|in|interests?|is|laws?|licen[cs]es?|like|line|more|"
    "notices?|on|or|owners?|ownership|patent|permission|resulting|statements?|then|those|treaty|under|you|"
    "the (software|library|program|work)"
)
COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}]*(©|copyright\s*(\(c\)|©)|(copyright|\(c\))[^\p{L}\p{N}]+"
    rf"(?!({SENTENCE_WORDS})(?![\p{{L}}\p{{N}}]))[\p{{L}}\p{{N}}])"
)
#: More known texts than this are not broadcast.
MAX_BROADCAST = 100_000


def canonical_line(line: Column) -> Column:
    """Lower case, words only, one spelling; a copyright statement becomes empty."""
    lower = F.lower(line)
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(variant), F.lit(usual))
    return F.when(lower.rlike(COPYRIGHT_LINE), "").otherwise(F.trim(words))


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text that are not empty."""
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), canonical_line)
    return F.array_remove(lines, "")


def digest_of(lines: Column) -> Column:
    return F.sha2(F.regexp_replace(F.array_join(lines, " "), " +", " "), 256)


def scan_licenses(
    documents: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``text_license`` and ``line_licenses`` of every document.

    ``known`` has the columns ``license`` and ``text``. ``text_license`` is the
    licence that the document consists of, or null; the first by name if several
    have that canonical text. ``line_licenses`` lists the licences that single
    lines name, sorted, each once. Rows that repeat a key share what any of them
    has. Null and empty texts, and texts of copyright lines only, have none.
    Other columns are left out; an empty table gives no rows.
    """
    digests = (
        known.select("license", canonical_lines(F.col("text")).alias("lines"))
        .filter(F.size("lines") > 0)
        .groupBy(digest_of(F.col("lines")).alias("digest"))
        .agg(F.min("license").alias("license"))
    )
    if known.count() <= MAX_BROADCAST:
        digests = F.broadcast(digests)

    def units(lines: Column) -> Column:
        whole = F.struct(F.lit(True).alias("whole"), digest_of(lines).alias("digest"))
        single = F.transform(
            F.array_distinct(lines), lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))
        )
        return F.when(F.size(lines) > 0, F.concat(F.array(whole), single))

    found = (
        documents.select(F.col(key).alias("key"), F.explode(bind(canonical_lines(F.col(text)), units)).alias("unit"))
        .select("key", "unit.whole", "unit.digest")
        .join(digests, "digest")
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses"),
        )
    )
    return documents.select(key).join(found, F.col(key).eqNullSafe(F.col("key")), "left").select(
        key, "text_license", F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses")
    )
