"""Per-file checks of a delivery: which files a strict read accepts, which are empty.

A delivery is a folder holding ``pedidos/`` (order CSV files) and
``pagamentos/`` (payment JSON Lines files). Both checks read all files of a
folder in one distributed scan and group rows by the file they came from, so
they cost one pass however many files there are. Files that yield no rows are
found by joining with the folder's file listing.
"""

from __future__ import annotations

import logging
import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.sources.lines import judge_order_line, judge_payment_line, well_formed

logger = logging.getLogger(__name__)


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _relative(path: Column, root: str) -> Column:
    # File paths are absolute (file:/..., hdfs://host:port/...); cut them after
    # the root folder's absolute path, which directly follows the scheme and
    # authority, to get the name relative to the delivery root.
    parsed = urlparse(root)
    folder = parsed.path if parsed.scheme else os.path.abspath(root)
    root_path = folder.rstrip("/") + "/"
    start = F.instr(path, root_path) + F.lit(len(root_path))
    return path.substr(start, F.lit(1 << 30))


def _source_file() -> Column:
    # The reader reports each row's file as a URI string (a space is %20),
    # while the file listing gives plain paths; decode the URI so that the
    # two match. '+' is literal in a URI path, so it is kept as it is.
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def list_files(spark: SparkSession, folder: str, *, recursive: bool) -> DataFrame:
    """One row (``path``) per file in ``folder``; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(folder)
        .select("path")
    )


def _lines(spark: SparkSession, folder: str, *, recursive: bool) -> DataFrame:
    """Every line of the files in ``folder``, with its file and its place there.

    Places only order the lines of one file: its first block holds the first line,
    and one task reads a block from its beginning.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.option("recursiveFileLookup", recursive).text(folder)
    return lines.select(_source_file().alias("path"), place.alias("place"), "value")


def _per_file_verdicts(lines: DataFrame, judgement: Column, *, header: bool) -> DataFrame:
    """Malformed and well-formed lines of each file, its header line left out."""
    judged = lines.select("path", "place", well_formed(judgement).cast("long").alias("good"))
    counted = judged.groupBy("path").agg(
        F.count("*").alias("lines"), F.sum("good").alias("good"), F.min_by("good", "place").alias("first")
    )
    first, skipped = (F.col("first"), 1) if header else (F.lit(0), 0)
    good = F.col("good") - first
    return counted.select("path", good.alias("good_rows"), (F.col("lines") - skipped - good).alias("bad_rows"))


def check_strict_ingest(
    spark: SparkSession,
    root: str,
    *,
    orders_folder: str = "pedidos",
    payments_folder: str = "pagamentos",
    sep: str = ";",
    time_zone: str = "UTC",
) -> DataFrame:
    """Whether a strict read of each delivered file, alone, meets no malformed record.

    Covers every file under the two folders, subfolders included. Each line is
    judged as the strict readers judge it (see ``payaudit.sources.lines``), blank
    ones included, but here one bad file does not stop the check of the others.

    Columns: ``arquivo`` (path relative to ``root``), ``aceito``, ``linhas``
    (rows read when accepted, else NULL).
    """
    orders_dir = _folder(root, orders_folder)
    payments_dir = _folder(root, payments_folder)
    line = F.col("value")
    verdicts = _per_file_verdicts(
        _lines(spark, orders_dir, recursive=True), judge_order_line(line, sep=sep, time_zone=time_zone), header=True
    ).unionByName(
        _per_file_verdicts(
            _lines(spark, payments_dir, recursive=True), judge_payment_line(line, time_zone=time_zone), header=False
        )
    )
    files = list_files(spark, orders_dir, recursive=True).unionByName(
        list_files(spark, payments_dir, recursive=True)
    )
    accepted = F.coalesce(F.col("bad_rows") == 0, F.lit(True))
    return files.join(verdicts, "path", "left").select(
        _relative(F.col("path"), root).alias("arquivo"),
        accepted.alias("aceito"),
        F.when(accepted, F.coalesce(F.col("good_rows"), F.lit(0))).cast("long").alias("linhas"),
    )


def check_empty_inputs(
    spark: SparkSession,
    root: str,
    *,
    orders_folder: str = "pedidos",
    payments_folder: str = "pagamentos",
) -> DataFrame:
    """Rows yielded by each file directly in the two folders; warns about empty ones.

    Lines are counted, not parsed. An empty input (a header-only CSV file, a
    JSON file without lines) is reported, logged as a warning, and never an error. Files in subfolders are not inputs of the
    report and get no row.

    Columns: ``arquivo`` (path relative to ``root``), ``linhas``, ``vazio``.
    The result (one row per file) is cached; unpersist it when done.
    """
    orders_dir = _folder(root, orders_folder)
    payments_dir = _folder(root, payments_folder)
    orders = _lines(spark, orders_dir, recursive=False).groupBy("path").agg((F.count("*") - 1).alias("rows"))
    payments = _lines(spark, payments_dir, recursive=False).groupBy("path").agg(F.count("*").alias("rows"))
    counts = orders.unionByName(payments)
    files = list_files(spark, orders_dir, recursive=False).unionByName(
        list_files(spark, payments_dir, recursive=False)
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    result = (
        files.join(counts, "path", "left")
        .select(
            _relative(F.col("path"), root).alias("arquivo"),
            rows.alias("linhas"),
            (rows == 0).alias("vazio"),
        )
        .persist()
    )
    for row in result.where("vazio").select("arquivo").collect():
        logger.warning("Delivered input '%s' holds no rows.", row["arquivo"])
    return result
