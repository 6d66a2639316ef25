"""The report kept up to date while payments arrive as a stream.

Payments are a streaming source; orders are a static table. Each micro-batch
of payments is filtered to declined-but-legitimate attempts and joined to the
year's orders (a stream-static inner join, so no state is kept between
batches), and the report rows are appended to a Parquet table.

The Parquet file sink and the checkpoint folder together give exactly-once
output: the sink records in its own log which files each batch committed, and
readers of the output folder see only committed files. A restart resumes from
the last committed batch, so rows are neither lost nor repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payaudit.operators.report import join_payments, report_columns, without_tie_column
from payaudit.operators.skew import HOT_KEY_SHARE, HotKey, find_hot_keys
from payaudit.plans.report import DEFAULT_YEAR, prepare_orders, prepare_payments
from payaudit.schemas import PAYMENTS
from payaudit.sources.files import records
from payaudit.sources.lines import judge_payment_line

logger = logging.getLogger(__name__)


def payments_stream(
    spark: SparkSession,
    path: str,
    *,
    file_format: str = "json",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    path_glob_filter: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """A stream of payments from files landing in the folder ``path``.

    Files are read with the declared schema. ``file_format`` is ``json``
    (delivered JSON Lines, read strictly) or ``parquet``.
    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` (size as stored)
    bounds each micro-batch. Every batch has a fixed cost, so where many small
    files land, a bound in bytes takes far less time. ``path_glob_filter`` keeps
    only matching file names.
    """
    reader = spark.readStream
    if path_glob_filter:
        reader = reader.option("pathGlobFilter", path_glob_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if file_format == "json":
        return records(reader.text(path), judge_payment_line(F.col("value"), time_zone=time_zone))
    return reader.schema(PAYMENTS).format(file_format).load(path)


def hot_orders_of_history(payments: DataFrame, min_share: float = HOT_KEY_SHARE) -> list[HotKey]:
    """Order ids holding a large share of the declined-but-legitimate payments
    already landed (a static DataFrame), to slice them in every micro-batch."""
    return find_hot_keys(prepare_payments(payments), "id_pedido", min_share=min_share)


def partitioned_orders_of_year(
    orders: DataFrame, year: int = DEFAULT_YEAR, time_zone: str = "UTC"
) -> DataFrame:
    """The year's orders as the report needs them, hash-partitioned and sorted
    by order id into ``spark.sql.shuffle.partitions`` parts, and cached.

    Joined to a payment stream, this side then needs no shuffle and no sort
    in any micro-batch: only the batch's payments are shuffled to match. The
    cache is built now (one pass over the orders): the planner relies on its
    partitioning only once it exists. It lives in memory, spilling to disk,
    until it is unpersisted; lost blocks are recomputed from the orders.
    """
    partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        prepare_orders(orders, year, time_zone)
        .repartition(partitions, "id_pedido")
        .sortWithinPartitions("id_pedido")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached.count()
    return cached


def report_stream_rows(
    orders: DataFrame,
    payments: DataFrame,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = "UTC",
    payments_hot: Sequence[HotKey] = (),
    cache_orders: bool = False,
) -> DataFrame:
    """Report rows (five columns) for a payment stream joined to static orders.

    ``payments_hot`` names order ids known to hold many payments (see
    :func:`hot_orders_of_history`); their payments are spread over several
    tasks in every micro-batch. Adaptive execution goes by compressed size and
    misses them: the few columns of one order compress to almost nothing.

    ``cache_orders`` reads the orders once and keeps them partitioned by id
    (see :func:`partitioned_orders_of_year`) instead of scanning and shuffling
    them in every micro-batch; orders added later are then not seen. Slicing
    hot ids re-partitions that side again, so the two are alternatives for a
    large orders table.
    """
    orders_of_year = (
        partitioned_orders_of_year(orders, year, time_zone)
        if cache_orders
        else prepare_orders(orders, year, time_zone)
    )
    joined = join_payments(orders_of_year, prepare_payments(payments), payments_hot=payments_hot)
    return without_tie_column(report_columns(joined))


def start_report_stream(
    orders: DataFrame,
    payments: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = "UTC",
    payments_hot: Sequence[HotKey] = (),
    cache_orders: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending report rows for a payment stream to a Parquet table.

    ``available_now`` processes everything available, in as many batches as
    the source's limits ask for, then stops; otherwise the query runs until
    stopped, triggering every ``processing_time`` (or as fast as data comes).
    Restart with the same ``checkpoint_path`` to resume where it stopped.
    """
    rows = report_stream_rows(
        orders,
        payments,
        year=year,
        time_zone=time_zone,
        payments_hot=payments_hot,
        cache_orders=cache_orders,
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    logger.info("Starting the report stream into '%s'.", output_path)
    return writer.start(output_path)
