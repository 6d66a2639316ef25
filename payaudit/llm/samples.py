"""Bounded samples of labelled rows, from which the small models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def hash_share(*columns: Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the values only, not on where a row lies."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) / float(1 << 40)


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    Labels with fewer rows are taken whole, so a rare label is learned as well
    as a frequent one. Rows without a label are left out. The choice does not
    depend on partitioning, and a repeated run takes the same rows. One number
    for each label is broadcast.
    """
    rows = rows.filter(F.col(label).isNotNull())
    shares = rows.groupBy(label).agg((F.lit(per_label) / F.count("*")).alias("_share"))
    return rows.join(F.broadcast(shares), label).filter(hash_share(F.col(key)) < F.col("_share")).drop("_share")


def text_block(text: Column, key: Column, chars: int) -> Column:
    """At most ``chars`` characters of ``text`` in one piece, from a place that a hash chooses."""
    places = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return text.substr((F.pmod(F.xxhash64(F.lit(3), key), places) + 1).cast("int"), F.lit(chars))
