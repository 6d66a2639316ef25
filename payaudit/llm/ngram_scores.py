"""How likely each document is under an n-gram model of the whole corpus.

Stupid backoff over token ids, with counts over all documents. Every occurrence
is judged by the others: an n-gram seen n times scores (n - 1) / (m - 1), where m
is the count of the ids before its last one. One seen nowhere else scores a
constant times what the n-gram without its first id scores. Otherwise nonsense
would be its own evidence and look certain.

Documents are held in blocks. Each block sends its different n-grams to shards,
dealt by hash, which add up the counts of all blocks and send the sums back. The
block then scores its documents, so no row is moved for each id of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payaudit.llm.packing import load_byte_bpe, token_ids
from payaudit.sources.workspace import new_work_folder

BACKOFF = 0.4
#: An n-gram is one number that holds each id plus one in 16 bits. Another 16 bits below
#: them have room for the place of a document in its block.
ID_BITS, MAX_ORDER = 16, 3
#: A block has about this many ids, and at most so many documents.
BLOCK_IDS, BLOCK_DOCUMENTS = 4_000_000, 1 << 15
#: One shard for so many ids of all documents.
SHARD_IDS = 4_000_000


def in_blocks(text: Column, tokenizer: str) -> Column:
    """Each text's ``block``, ``n_tokens`` and ``ids``, as little-endian 16-bit numbers."""
    most_ids, most_documents = BLOCK_IDS, BLOCK_DOCUMENTS

    @F.pandas_udf("block long, n_tokens long, ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_byte_bpe(tokenizer)
        if encoding.n_vocab >= 1 << ID_BITS:
            raise ValueError(f"the tokenizer has {encoding.n_vocab} ids; {(1 << ID_BITS) - 1} are possible")
        block, size, documents = TaskContext.get().partitionId() << 40, 0, 0
        for batch in batches:
            rows = []
            for value in batch:
                ids = token_ids(encoding, value or "")
                if size >= most_ids or documents == most_documents:
                    block, size, documents = block + 1, 0, 0
                size, documents = size + len(ids), documents + 1
                rows.append((block, len(ids), ids.astype("<u2").tobytes()))
            yield pd.DataFrame(rows, columns=["block", "n_tokens", "ids"])

    return encode(text)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def ngram_at_each_id(texts: list[bytes], order: int) -> np.ndarray:
    """Each id with the ``order`` - 1 ids before it, or as many as there are, and its text's place; sorted."""
    ids = np.frombuffer(b"".join(texts), "<u2").astype(np.uint64) + 1
    places = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(text) // 2 for text in texts])
    ngrams = ids.copy()
    for back in range(1, order):
        ngrams[back:] |= np.where(places[back:] == places[:-back], ids[:-back] << ID_BITS * back, 0)
    return np.sort(ngrams << ID_BITS | places)


def with_shorter(ngrams: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of every length and their counts, from those of the longest at each id; sorted."""
    found = []
    for length in range(order, 0, -1):
        first = np.searchsorted(ngrams, np.uint64(1 << ID_BITS * (length - 1)))
        found.append((ngrams[first:], counts[first:]))
        ends = np.append(ngrams[:first], ngrams[first:] & np.uint64((1 << ID_BITS * (length - 1)) - 1))
        by_end = np.argsort(ends)
        starts = run_starts(ends[by_end])
        ngrams, counts = ends[by_end][starts], np.add.reduceat(counts[by_end], starts)
    return tuple(np.concatenate(parts) for parts in zip(*reversed(found)))


def dealt(ngrams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams' places sorted by shard, the shards that have any, and where each of these starts."""
    mixed = ngrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    shard = (mixed % np.uint64(shards)).astype(np.min_scalar_type(shards))
    by_shard = np.argsort(shard, kind="stable")
    starts = run_starts(shard[by_shard])
    return by_shard, shard[by_shard][starts], starts


def packed(numbers: np.ndarray) -> bytes:
    """Small 64-bit numbers in little space: all first bytes, all second bytes and so on, compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(content: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(content, 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def count_in_blocks(rows: DataFrame, order: int, shards: int) -> DataFrame:
    """For each block and shard, the different n-grams (as steps from one to the next) and their counts."""

    def count(documents: pa.Table) -> pa.Table:
        longest = ngram_at_each_id(documents["ids"].to_pylist(), order) >> ID_BITS
        starts = run_starts(longest)
        ngrams, counts = with_shorter(longest[starts], np.diff(starts, append=len(longest)).astype(np.uint64), order)
        by_shard, names, starts = dealt(ngrams, shards)
        parts = np.split(by_shard, starts[1:])[: len(names)]
        return pa.table({
            "shard": pa.array(names, pa.int64()),
            "block": pa.array([documents["block"][0].as_py()] * len(names), pa.int64()),
            "size": pa.array(map(len, parts), pa.int64()),
            "steps": pa.array([packed(np.diff(ngrams[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
            "counts": pa.array([packed(counts[part]) for part in parts], pa.binary()),
        })

    return rows.groupBy("block").applyInArrow(count, "shard long, block long, size long, steps binary, counts binary")


def add_up(counted: DataFrame) -> DataFrame:
    """The rows of ``count_in_blocks`` with the counts of all blocks instead of their own."""

    def add(shard: pa.Table) -> pa.Table:
        sizes = shard["size"].to_pylist()
        ngrams = [np.cumsum(unpacked(*part)) for part in zip(shard["steps"].to_pylist(), sizes)]
        distinct = np.sort(np.concatenate(ngrams))
        distinct = distinct[run_starts(distinct)]
        places = [np.searchsorted(distinct, part) for part in ngrams]
        sums = np.zeros(len(distinct), np.uint64)
        for place, counts, size in zip(places, shard["counts"].to_pylist(), sizes):
            sums[place] += unpacked(counts, size)
        found = pa.array([packed(sums[place]) for place in places], pa.binary())
        return shard.select(["shard", "block", "size"]).append_column("counts", found)

    return counted.groupBy("shard").applyInArrow(add, "shard long, block long, size long, counts binary")


def score_ngrams(ngrams: np.ndarray, counts: np.ndarray, order: int, total: int) -> np.ndarray:
    """The log score of each n-gram; ``ngrams`` is sorted and has the beginning and the end of each."""
    scores = np.log(counts / total)
    for length in range(2, order + 1):
        limits = np.array([1 << ID_BITS * (length - 1), 1 << ID_BITS * length], np.uint64)
        these = slice(*np.searchsorted(ngrams, limits))
        beginning = np.searchsorted(ngrams, ngrams[these] >> ID_BITS)
        end = np.searchsorted(ngrams, ngrams[these] & np.uint64((1 << ID_BITS * (length - 1)) - 1))
        seen = counts[these] > 1
        scores[these] = scores[end] + log(BACKOFF)
        scores[these][seen] = np.log((counts[these][seen] - 1) / (counts[beginning][seen] - 1))
    return scores


def score_blocks(rows: DataFrame, sums: DataFrame, order: int, shards: int, total: int) -> DataFrame:
    """``key``, ``n_tokens`` and ``log_score`` of each document, from the counts sent back to its block."""

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        texts = documents["ids"].to_pylist()
        occurrences = ngram_at_each_id(texts, order)
        longest = occurrences >> ID_BITS
        starts = run_starts(longest)
        times = np.diff(starts, append=len(longest))
        ngrams, counts = with_shorter(longest[starts], times.astype(np.uint64), order)
        answers = answers.sort_by("shard")
        parts = [unpacked(*part) for part in zip(answers["counts"].to_pylist(), answers["size"].to_pylist())]
        if parts:
            counts[dealt(ngrams, shards)[0]] = np.concatenate(parts)
        scores = score_ngrams(ngrams, counts, order, total)[np.searchsorted(ngrams, longest[starts])]
        places = (occurrences & np.uint64((1 << ID_BITS) - 1)).astype(np.int64)
        found = np.bincount(places, np.repeat(scores, times), len(texts))
        return documents.select(["key", "n_tokens"]).append_column("log_score", pa.array(found, pa.float64()))

    schema = StructType([rows.schema["key"], rows.schema["n_tokens"]]).add("log_score", "double")
    return rows.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, schema)


def score_documents(
    documents: DataFrame, tokenizer: str, order: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_tokens``, ``mean_log_score`` and ``log_score`` of every document.

    The model is counted over all of ``documents``, with up to ``order`` (1 to 3)
    ids in an n-gram; the first ids of a document have fewer before them. A single
    id scores its share of all ids. Scores are natural logarithms; ``log_score``
    is their sum and the mean is per id, so it compares documents of any length.
    A null text counts as empty; it has score 0 and a null mean. Every row is
    scored for itself, repeated keys included. Other columns are left out; an
    empty table gives no rows. ``tokenizer`` is the path of a byte-level BPE
    ``tokenizer.json`` with fewer than 65,536 ids that every executor can open.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 1 to {MAX_ORDER}, not {order}")
    spark = documents.sparkSession
    folder = new_work_folder(spark, "ngram-scores")
    found = documents.select(F.col(key).alias("key"), in_blocks(F.col(text), tokenizer).alias("found"))
    found.write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder).select("key", "found.*")

    total = rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    shards = 1 + total // SHARD_IDS
    # Both uses of ``rows`` need them dealt by block, which Spark does once.
    sums = add_up(count_in_blocks(rows, order, shards))
    return score_blocks(rows, sums, order, shards, total).select(
        F.col("key").alias(key), "n_tokens",
        (F.col("log_score") / F.nullif("n_tokens", F.lit(0))).alias("mean_log_score"), "log_score",
    )
