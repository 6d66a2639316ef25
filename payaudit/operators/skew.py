"""Equi-join that stays balanced when a few keys hold a large share of rows.

A plain shuffle join sends every row of a key to one task. When one order
holds a tenth (or a third) of all payment attempts, that task does a tenth of
the whole join and the stage waits for it. The join here spreads such hot keys
over many tasks:

* rows of the side where the key is hot get a salt from a deterministic hash
  of the row, so each task receives a slice of the hot key;
* rows of the other side for that key are copied once per salt, so every
  pair still meets exactly once.

Adaptive execution splits large partitions too, but it goes by compressed size:
rows of one key with few other columns compress to almost nothing, so a slow
task can look small. The join here is for those cases.

Keys that are not hot keep slice 0 and are neither split nor copied: their
rows only pass a broadcast lookup and a one-element explode. Hot keys are
found on a sample; the sample only chooses where to split, so the join's
result never depends on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from payaudit.functions.columns import row_fingerprint

# A key is hot when it holds at least this share of a side's rows; at most
# 1 / HOT_KEY_SHARE keys per side can be hot.
HOT_KEY_SHARE = 0.01
# Rows sampled to find hot keys. A smaller table is looked at whole, so keys are
# found by the same rule at every size.
HOT_KEY_SAMPLE_ROWS = 100_000

_SALTS = StructType(
    [
        StructField("_hot_key", StringType(), True),
        StructField("left_salts", IntegerType(), False),
        StructField("right_salts", IntegerType(), False),
    ]
)


@dataclass(frozen=True)
class HotKey:
    """A join key value and the estimated share of a side's rows it holds."""

    value: str
    share: float


def find_hot_keys(
    df: DataFrame, key: str, *, min_share: float = HOT_KEY_SHARE, sample_rows: int = HOT_KEY_SAMPLE_ROWS
) -> list[HotKey]:
    """Keys holding at least ``min_share`` of ``df``'s rows with a key.

    The shares are estimated on about ``sample_rows`` rows. At most
    ``1 / min_share`` keys can reach that share, so what comes back to the
    driver is bounded whatever the size of the data. Counts are combined
    map-side before they are shuffled.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    keys = df.select(F.col(key).alias("key")).where(F.col("key").isNotNull())
    rows = keys.count()
    if rows > sample_rows:
        keys = keys.sample(fraction=sample_rows / rows, seed=7)
    share = F.col("count") / max(1, min(rows, sample_rows))
    found = keys.groupBy("key").count().where(share >= min_share).select("key", share.alias("share"))
    return [HotKey(*row) for row in found.collect()]


# Slices per average task's worth of a hot key's rows. Slices land on tasks by
# hash, so several small slices per task even out where a few large ones
# would collide.
_SLICES_PER_TASK = 4


def _salt_count(share: float, partitions: int) -> int:
    return max(2, math.ceil(_SLICES_PER_TASK * share * partitions))


def _shuffle_partitions(spark: SparkSession) -> int:
    # The number of reduce tasks a shuffle starts with; some deployments set a
    # non-numeric value, in which case the cluster's parallelism stands in.
    setting = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(setting))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def salt_plan(
    left_hot: Iterable[HotKey], right_hot: Iterable[HotKey], partitions: int
) -> list[tuple[str, int, int]]:
    """For every hot key, how many slices each side's rows are cut into.

    A key hot on one side is cut on that side only; the other side's rows for
    it are copied once per slice. A key hot on both sides is cut on both into
    a grid, so that neither side is copied as often as the other is cut.
    """
    left = {h.value: _salt_count(h.share, partitions) for h in left_hot}
    right = {h.value: _salt_count(h.share, partitions) for h in right_hot}
    plan = []
    for value in sorted(set(left) | set(right)):
        lsalts, rsalts = left.get(value, 1), right.get(value, 1)
        if lsalts > 1 and rsalts > 1:
            lsalts = math.ceil(math.sqrt(lsalts))
            rsalts = math.ceil(math.sqrt(rsalts))
        plan.append((value, lsalts, rsalts))
    return plan


def _salted(df: DataFrame, key: str, salts: DataFrame, own: str, other: str) -> DataFrame:
    # own slice: hash of the row modulo the number of slices on this side;
    # other slice: one copy of the row per slice on the other side.
    columns = df.columns
    joined = df.join(F.broadcast(salts), df[key] == salts["_hot_key"], "left")
    own_slice = F.when(
        salts[own] > 1, F.pmod(row_fingerprint(*columns), salts[own]).cast("int")
    ).otherwise(F.lit(0))
    other_n = F.coalesce(salts[other], F.lit(1))
    return joined.select(
        *[df[c] for c in columns],
        own_slice.alias(f"_salt_{own}"),
        F.explode(F.sequence(F.lit(0), other_n - 1)).alias(f"_salt_{other}"),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    left_hot: Sequence[HotKey] = (),
    right_hot: Sequence[HotKey] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Inner equi-join on ``key`` with hot keys cut into slices.

    Returns the same rows as ``left.join(right, key)``: one row per pair of
    rows with equal, non-NULL keys, ``key`` once, then the other columns of
    ``left`` and of ``right``. Without hot keys it is exactly that join, and
    Catalyst picks broadcast or sort-merge as usual.
    """
    if not left_hot and not right_hot:
        return left.join(right, key)
    spark: SparkSession = left.sparkSession
    if partitions is None:
        partitions = _shuffle_partitions(spark)
    plan = salt_plan(left_hot, right_hot, partitions)
    # At most 2 / min_share rows: small enough to broadcast by construction.
    salts = spark.createDataFrame(plan, _SALTS)
    left_s = _salted(left, key, salts, "left_salts", "right_salts")
    right_s = _salted(right, key, salts, "right_salts", "left_salts")
    slice_keys = [key, "_salt_left_salts", "_salt_right_salts"]
    return left_s.join(right_s, slice_keys).drop("_salt_left_salts", "_salt_right_salts")


__all__ = ["HOT_KEY_SAMPLE_ROWS", "HOT_KEY_SHARE", "HotKey", "find_hot_keys", "salt_plan", "skew_join"]
