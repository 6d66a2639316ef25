"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept and returns those
that it keeps, with the columns of ``documents``; the last one returns pieces
of packed sequences. ``run`` writes each stage's result to the shared folder
and reads it back for the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.llm.exact_dedup import deduplicate
from payaudit.llm.language_id import identify_language, learn_language_dictionaries
from payaudit.llm.packing import pack_documents
from payaudit.llm.quality_rules import learn_decision_list
from payaudit.llm.queries import (
    RULE_TEXTS,
    judge_quality,
    sampled_texts,
    table,
    tokenizer_file,
    written_statistics,
)
from payaudit.llm.simhash import near_duplicates
from payaudit.sources.workspace import new_work_folder


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear."""
    found = identify_language(docs, learn_language_dictionaries(docs), into="_language")
    return found.filter("_language.accepted").drop("_language")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or the learned quality rules."""
    labels = table(spark, sf_dir, "labels")
    rules = learn_decision_list(sampled_texts(table(spark, sf_dir, "documents"), labels, RULE_TEXTS))
    # The whole row rides along as one column, whatever its columns are called.
    rows = written_statistics(docs.select(F.struct("*").alias("_row"), "text"))
    return judge_quality(rows, rules).filter("kept").select("_row.*")


def with_row_keys(docs: DataFrame, *order: Column) -> DataFrame:
    """Add ``_key``, which no two rows share and which sorts by ``order``.

    Ids may be missing or repeated, so they cannot tell which row stays. Rows of
    Parquet files are known by their place there. Others are written and read back:
    computed again, they could get other keys.
    """
    place = (F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("_key", F.struct(*order, F.struct(*place).alias("row")))
    except AnalysisException:
        folder = new_work_folder(docs.sparkSession, "row-keys")
        docs.write.parquet(folder)
        return with_row_keys(docs.sparkSession.read.parquet(folder), *order)


def rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``_key`` is in ``kept``, without that column."""
    # Keys are many times larger in memory than in files, where Spark takes their size. Small
    # as they look there, they would all go through its driver for a broadcast.
    kept = kept.select(F.col("_key.row").alias("_row")).hint("merge")
    return docs.join(kept, F.col("_key.row") == F.col("_row"), "left_semi").drop("_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id."""
    docs = with_row_keys(docs, F.col("doc_id"))
    return rows_of(docs, deduplicate(docs, key="_key").filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    docs = with_row_keys(docs, F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"))
    found = near_duplicates(docs, shingle_words=4, max_distance=4, key="_key")
    return rows_of(docs, found.filter("_key <=> component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_language),
    ("quality_rules", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = new_work_folder(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
