"""The operators applied to the tables of a folder, with production settings.

Each function takes the Spark session and a folder holding ``documents``,
``labels`` and ``pages`` as Parquet, and returns one row per input row (packing:
per piece) with compact digests in place of texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.llm.exact_dedup import deduplicate
from payaudit.llm.language_id import identify_language, learn_language_dictionaries
from payaudit.llm.license_scan import scan_licenses
from payaudit.llm.license_texts import known_licenses
from payaudit.llm.ngram_scores import score_documents
from payaudit.llm.packing import pack_documents
from payaudit.llm.pieces import load_piece_model, round_trip_pieces
from payaudit.llm.quality_classifier import SAMPLE_TEXTS as CLASSIFIER_TEXTS
from payaudit.llm.quality_classifier import learn_quality, score_quality
from payaudit.llm.quality_rules import SAMPLE_TEXTS as RULE_TEXTS
from payaudit.llm.quality_rules import learn_decision_list
from payaudit.llm.repeated_passages import remove_repeated_passages
from payaudit.llm.samples import labelled_sample
from payaudit.llm.simhash import near_duplicates
from payaudit.llm.text_statistics import with_text_statistics
from payaudit.llm.warc import read_archives, write_archives
from payaudit.sources.workspace import new_work_folder

#: Scores from here on count as good text.
GOOD_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of documents that models do not learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def sampled_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``quality`` of about ``per_label`` documents of each quality.

    They are drawn from the labels alone. These few ids are broadcast, so texts are read
    once and only those of the sample are moved: written, for a model to be fitted on.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality IN (0, 1)")
    sample = labelled_sample(labels, "quality", "doc_id", per_label)
    return written(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and whether each document passes the learned quality rules.

    A document fails at once when it has under 10 words or over a fifth of its
    words lie in repeated five-word windows; the learned decision list judges
    the rest.
    """
    texts = table(spark, folder, "documents")
    rules = learn_decision_list(sampled_texts(texts, table(spark, folder, "labels"), RULE_TEXTS))
    documents = with_text_statistics(texts.select("doc_id", "text")).drop("text")
    return judge_quality(written(documents), rules).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", "base_failed", "kept", rules.rule_number().alias("rule"),
    )


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that they are computed once.

    Planned together with what uses them, Spark would count the words of a text again
    for each condition of each rule.
    """
    folder = new_work_folder(rows.sparkSession, "written")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def written_statistics(documents: DataFrame) -> DataFrame:
    return written(with_text_statistics(documents))


def judge_quality(documents: DataFrame, rules) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that have text statistics."""
    words = F.col("stats.n_words")
    return documents.withColumn(
        "base_failed", (words < 10) | (100 * F.col("stats.n_repeat_words") > 20 * words)
    ).withColumn("kept", ~F.col("base_failed") & rules.verdict())


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids, one row per piece."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = learn_language_dictionaries(documents.filter(~held_out()))
    return identify_language(documents.drop("lang"), dictionaries).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.accepted",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned outside the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(~held_out() & F.col("quality").isin(0, 1))
    counts = {int(quality): count for quality, count in labels.groupBy("quality").count().collect()}
    model = learn_quality(sampled_texts(documents, labels, CLASSIFIER_TEXTS), label_counts=counts)
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with identical text."""
    return deduplicate(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes that also occur elsewhere."""
    found = remove_repeated_passages(table(spark, folder, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding gives its text back."""
    model = load_piece_model(tokenizer_file("piece_bpe_32k.model"))
    return round_trip_pieces(table(spark, folder, "documents").select("doc_id", "text"), model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
        F.xxhash64("piece_ids").alias("ids_xxhash64"),
        (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "\u2581", " ")).alias("restored"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back."""
    archives = new_work_folder(spark, "page-archives")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document is or names on a line."""
    known = spark.createDataFrame(known_licenses(), "license string, text string")
    return scan_licenses(table(spark, folder, "documents"), known)


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's score under an n-gram model of all documents."""
    return score_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
