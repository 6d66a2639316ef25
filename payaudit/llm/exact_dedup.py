"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New data is reduced
to one row per distinct text; a sort-merge anti-join finds the texts that the
index lacks, and these are appended. Only digests are shuffled, never texts.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.sources.workspace import new_work_folder

BUCKETS = 32


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class DigestIndex:
    """A table of known texts at ``path``: their digest and the row that stays.

    Opening a path that holds an index continues it; its number of buckets must
    then be the one it was made with. One task handles one bucket, so choose as
    many buckets as the index will hold times 100 MB of digests (a million texts
    each). ``key_type`` is the type of the ids.
    """

    def __init__(self, spark: SparkSession, path: str, key_type: str = "bigint", buckets: int = BUCKETS):
        self.spark = spark
        self.table = f"digest_index_{zlib.crc32(path.encode()):08x}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id {key_type}) USING PARQUET "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add_new(self, groups: DataFrame) -> None:
        """Append the (digest, keep_id) rows whose digest is not known yet."""
        new = groups.select("digest", "keep_id").join(
            self.rows().select("digest").hint("merge"), "digest", "left_anti"
        )
        # The join deals new rows as the table's buckets are, so each task writes its own bucket.
        new.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(
    documents: DataFrame, index: DigestIndex | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Which of the rows with equal texts stays, for every row of ``documents``.

    Returns ``key``, ``digest``, ``keep_id`` (the key that stays), ``group_size``
    (rows of this table with the text) and ``kept``. Texts are equal when their
    bytes are; a null text counts as empty. Of a text that is new to the index
    the largest key stays; a text that an earlier table brought keeps the key it
    has there. Without ``index`` the table is judged by itself.

    Running the same table again gives the same result and appends nothing, so
    a run that was stopped can be repeated. Rows that repeat both key and text
    are one document and share its result; so do rows of one text without any
    key. Other columns are left out. An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "exact-dedup")
    if index is None:
        key_type = documents.schema[key].dataType.simpleString()
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        index = DigestIndex(spark, f"{folder}/index", key_type, buckets=partitions)

    documents.select(F.col(key), text_digest(F.col(text)).alias("digest")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    digests.groupBy("digest").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size")).write.parquet(
        f"{folder}/texts"
    )
    # Read back: in one plan Spark would join all copies to the index and group them afterwards.
    texts = spark.read.parquet(f"{folder}/texts")
    index.add_new(texts)
    # Keys can be far larger in memory than in files, where Spark takes their size: no broadcasts.
    texts.drop("keep_id").join(index.rows().hint("merge"), "digest").write.parquet(f"{folder}/groups")

    # Both sides are read from files and shuffled by the join itself, so that
    # adaptive execution can split a text that very many rows share.
    return digests.join(spark.read.parquet(f"{folder}/groups").hint("merge"), "digest").select(
        key, "digest", "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept")
    )
