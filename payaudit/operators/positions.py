"""Global row positions of a sorted DataFrame, computed without one big task.

``row_number()`` over a window with no partition moves every row into a single
task. Here each task numbers its own rows, and a tiny table of per-task row
counts (one row per task, not per data row) turns those local numbers into
global positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payaudit.sources.workspace import new_work_folder

# monotonically_increasing_id() puts the task index in the upper 31 bits and
# the row's index within the task in the lower 33 bits.
_LOCAL_BITS = 33


def with_positions(sorted_df: DataFrame, name: str = "posicao") -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``sorted_df``'s order.

    ``sorted_df`` must be globally sorted (``orderBy``), so that task i holds
    rows that all come before those of task i + 1. Positions run 1..n without
    gaps or repeats. The rows are written to the shared folder now and read back,
    in no particular order. Rows tied on every sort key may swap positions between
    runs; break ties in the sort when that matters.
    """
    # The numbers are written with the rows. Computed twice, once to count and once
    # to number, the sort could deal the rows to its tasks in two different ways.
    folder = new_work_folder(sorted_df.sparkSession, "positions")
    sorted_df.withColumn("_row_id", F.monotonically_increasing_id()).write.parquet(folder)
    tagged = sorted_df.sparkSession.read.parquet(folder).select(
        "*",
        F.shiftright("_row_id", _LOCAL_BITS).alias("_task"),
        F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    per_task = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per task: a single-task window over it is cheap at any data size.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_task").select(
        *sorted_df.columns, (F.col("_offset") + F.col("_local") + 1).alias(name)
    )
