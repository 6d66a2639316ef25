"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into segments. Of two fingerprints that differ in few bits,
some segment differs in very few, so a table of segment values is searched with
all values in a small Hamming ball around each segment, and the whole distance
is checked for what matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payaudit.llm.components import connected_components
from payaudit.sources.workspace import new_work_folder

BITS = 64
SEED = 42
#: Shingles are counted in blocks of this many, to bound memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space. Each shingle
    of ``shingle_words`` words counts as often as it occurs; a shorter text is
    one shingle. A bit is set when over half of the shingles' hashes have it.
    A text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(shingles), BLOCK):
        block = shingles[at : at + BLOCK]
        hashes = np.fromiter(map(xxh64_intdigest, block, repeat(SEED)), "<u8", len(block))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view("<i8")[0])


def with_fingerprint(
    documents: DataFrame, shingle_words: int, text: str = "text", into: str = "fingerprint"
) -> DataFrame:
    """``documents`` with each whole text's SimHash as a long; see ``fingerprint``."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(value, shingle_words) for value in batch], dtype="int64")

    return documents.withColumn(into, of_texts(F.col(text)))


def segment_plan(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment to search.

    If two fingerprints differ in at most ``max_distance`` bits, at least one
    segment differs in at most its radius: were all beyond it, the differences
    would add up to more.
    """
    base, extra = divmod(max_distance, segments)
    plan, first = [], 0
    for i in range(segments):
        width = (BITS - first) // (segments - i)
        radius = base if i <= extra else base - 1
        if radius >= 0:
            plan.append((first, width, radius))
        first += width
    return plan


def near_groups(groups: DataFrame, max_distance: int, segments: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of groups that hold fingerprints within ``max_distance`` bits.

    ``groups`` has distinct longs in ``fingerprint`` and the group of each in
    ``component``. A pair can appear more than once. Each of n fingerprints
    meets about n / 2**(64 / segments) others by chance for every value it
    searches: use two segments, with more values to search, beyond some hundred
    million.
    """
    entries, probes = [], []
    for number, (first, width, radius) in enumerate(segment_plan(max_distance, segments)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        ball = [
            sum(1 << bit for bit in bits)
            for size in range(radius + 1)
            for bits in combinations(range(width), size)
        ]
        slot = F.lit(number << 60).cast("long")
        entries.append(value.bitwiseOR(slot))
        probes += [value.bitwiseXOR(F.lit(mask).cast("long")).bitwiseOR(slot) for mask in ball]
    table = groups.select(
        F.col("fingerprint").alias("x"), F.col("component").alias("a"), F.explode(F.array(*entries)).alias("slot")
    )
    search = groups.select(
        F.col("fingerprint").alias("y"), F.col("component").alias("b"), F.explode(F.array(*probes)).alias("slot")
    )
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance
    # Spark takes the size before ``explode`` for that after it, and would send dozens of
    # rows for each fingerprint through its driver to every executor.
    return table.join(search.hint("merge"), "slot").filter((F.col("a") != F.col("b")) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, the smallest
    key that can be reached over links of at most ``max_distance`` differing
    bits, itself included. Texts without words share fingerprint 0 and are
    linked like any others. Keys that are null do not count as smallest; a
    group without any other key has a null ``component_id``. Repeated rows give
    repeated results; other columns are left out. An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "simhash")
    with_fingerprint(documents.select(key, text), shingle_words, text).drop(text).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("fingerprint").agg(F.min(key).alias("smallest")).withColumn(
        "component", F.col("fingerprint")
    ).write.parquet(f"{folder}/0")
    groups = spark.read.parquet(f"{folder}/0")
    # The closest are joined first. Many copies that differ slightly are then few
    # groups, and links within a group are not sought again.
    for distance in sorted({max_distance // 2, max_distance}):
        joined = connected_components(near_groups(groups, distance)).withColumnRenamed("component", "joined")
        groups.join(joined, F.col("component") == F.col("node"), "left").select(
            "fingerprint", "smallest", F.coalesce("joined", "component").alias("component")
        ).write.parquet(f"{folder}/{distance + 1}")
        groups = spark.read.parquet(f"{folder}/{distance + 1}")
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    # Keys can be far larger in memory than in files, where Spark takes their size: no broadcasts.
    groups.select("fingerprint", "component").join(smallest.hint("merge"), "component").drop("component").write.parquet(
        f"{folder}/groups"
    )
    return rows.join(spark.read.parquet(f"{folder}/groups").hint("merge"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )
