"""Remove passages that occur more than once in a collection of texts.

Every string of the sought length is known by its anchor, the least hash among its
short substrings. Equal strings have equal anchors, so only places whose anchor
occurs twice can hold repeats. What surrounds them is dealt to shards by anchor;
each shard is sorted into a suffix array, where repeats are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.llm.induced_sorting import repeated_places
from payaudit.sources.workspace import new_work_folder

#: Bytes of the substrings that anchors are chosen from.
GRAM = 24
#: Texts are hashed together up to this many bytes, to bound memory.
BLOCK_BYTES = 1 << 18
#: Bytes that follow each passage in a shard; UTF-8 has no such byte.
END = b"\xff"
#: Text that a shard is meant to hold.
SHARD_BYTES = 4 << 20

PLACE = "row struct<file: long, at: long>"
ANCHORS = f"anchor long, context long, {PLACE}, start int, size int"
CONTEXT = pa.struct([("anchor", pa.int64()), ("context", pa.int64()), ("offset", pa.int64()), ("size", pa.int64())])
PASSAGES = (
    "shard int, content binary, contexts array<struct<anchor: long, context: long, offset: long, size: long>>"
)


@lru_cache(maxsize=1)
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte; the powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    numbers = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    powers = [
        np.cumprod(np.append(np.uint64(1), np.full(BLOCK_BYTES, x, np.uint64))) for x in (base, pow(base, -1, 1 << 64))
    ]
    return numbers, *powers


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    rows = -(-len(x) // width)
    blocks = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(rows, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(to_come[:count], so_far[width - 1 : width - 1 + count])


def anchors_of(text: np.ndarray, lengths: list[int], length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash of the context, first place and number of places, for each stretch of ``text``.

    ``text`` is several pieces in a row, of the given ``lengths``. All strings of
    ``length`` bytes that start in a stretch have its anchor; its context is what they
    cover together.
    """
    if len(text) < length:
        return tuple(np.zeros((4, 0), np.int64))
    numbers, powers, inverse = hash_tables()
    sums = np.append(np.uint64(0), np.cumsum(numbers[text] * powers[: len(text)]))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(text) - GRAM + 1])
    # The place in the lower half: of equal hashes the first is least.
    placed = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    at = sliding_minimum(placed, length - GRAM + 1) & np.uint64(0xFFFFFFFF)
    piece = np.repeat(np.arange(len(lengths)), lengths)
    whole = piece[: len(at)] == piece[length - 1 :]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])))
    size = np.diff(np.append(first, len(at)))
    first, size = first[whole[first]], size[whole[first]]
    context = mixed((sums[first + size + length - 1] - sums[first]) * inverse[first])
    return grams[at[first].astype(np.int64)].view(np.int64), context.view(np.int64), first, size


def find_anchors(rows: DataFrame, length: int) -> DataFrame:
    """The stretches of every text, by anchor and context."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, held = [], 0

            def found() -> pa.RecordBatch:
                lengths = [len(content) for _, _, content in pieces]
                text = np.frombuffer(b"".join(content for _, _, content in pieces), np.uint8)
                anchor, context, first, size = anchors_of(text, lengths, length)
                begins = np.cumsum([0, *lengths])
                piece = np.searchsorted(begins, first, "right") - 1
                row, start = (np.array([p[i] for p in pieces], np.int64)[piece] for i in (0, 1))
                start += first - begins[piece]
                return pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(context), batch.column(0).take(pa.array(row))]
                    + [pa.array(x.astype(np.int32)) for x in (start, size)],
                    ["anchor", "context", "row", "start", "size"],
                )

            for row, value in enumerate(batch.column(1)):
                text = value.as_py()
                # Parts of a long text share what strings starting in one reach over its end.
                for begin in range(0, len(text) - length + 1, BLOCK_BYTES - length + 1):
                    content = text[begin : begin + BLOCK_BYTES]
                    if held + len(content) > BLOCK_BYTES:
                        yield found()
                        pieces, held = [], 0
                    pieces.append((row, begin, content))
                    held += len(content)
            if pieces:
                yield found()

    return rows.select("row", "text").mapInArrow(find, ANCHORS)


def cut_passages(rows: DataFrame, length: int) -> DataFrame:
    """What the ``wanted`` stretches of each text cover, joined where they adjoin in a shard."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column(0), batch.column(1)):
                text, end, shard = text.as_py(), None, None
                for of in sorted(wanted.as_py(), key=lambda x: (x["shard"], x["start"])):
                    if of["shard"] != shard or of["start"] != end:
                        shard, begin = of["shard"], of["start"]
                        out.append([shard, text, begin, 0, []])
                    end = of["start"] + of["size"]
                    out[-1][3] = end + length - 1
                    if of["reported"]:
                        out[-1][4].append(
                            {"anchor": of["anchor"], "context": of["context"], "offset": of["start"] - begin, "size": of["size"]}
                        )
            columns = [
                pa.array([x[0] for x in out], pa.int32()),
                pa.array([x[1][x[2] : x[3]] for x in out], pa.binary()),
                pa.array([x[4] for x in out], pa.list_(CONTEXT)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "content", "contexts"])

    return rows.select("text", "wanted").mapInArrow(cut, PASSAGES)


def sort_shards(passages: DataFrame, length: int) -> DataFrame:
    """Which places of each context begin strings that also start elsewhere, shard by shard.

    ``passages`` are partitioned by shard and sorted. Places are counted from the
    beginning of the context: from ``first`` to before ``last``.
    """

    def repeats(contents: list[bytes], contexts: list[pa.Array]) -> pa.RecordBatch:
        begins = np.cumsum([0] + [len(content) + 1 for content in contents])
        repeated = repeated_places(np.frombuffer(END.join(contents), np.uint8), length)
        fields = pa.concat_arrays(contexts)
        anchor, context, offset, size = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(4))
        begin = np.repeat(begins[:-1], list(map(len, contexts))) + offset
        of, first, last = [], [], []
        counts = np.append(0, np.cumsum(repeated))
        many = counts[begin + size] - counts[begin]
        whole = np.flatnonzero(many == size)
        for i in np.flatnonzero((many > 0) & (many < size)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[begin[i] : begin[i] + size[i]].view(np.int8), [0]])))
            ranges = edges.reshape(-1, 2).tolist()
            of += [i] * len(ranges)
            first += [a for a, _ in ranges]
            last += [b for _, b in ranges]
        of = np.append(whole, np.array(of, np.int64))
        first, last = np.append(np.zeros(len(whole), np.int64), first), np.append(size[whole], last)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[of]), pa.array(context[of]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
            ["anchor", "context", "first", "last"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, contents, contexts = None, [], []
        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                if number != shard and contents:
                    yield repeats(contents, contexts)
                    contents, contexts = [], []
                shard = number
                contents.append(batch.column(1)[i].as_py())
                contexts.append(batch.column(2)[i].values)
        if contents:
            yield repeats(contents, contexts)

    return passages.mapInArrow(search, "anchor long, context long, first int, last int")


def located(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``row`` (the document's place in its file), ``key`` and ``text`` (its bytes).

    Places stay the same however often the files are read. Documents that do not come
    from Parquet files are written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    try:
        return documents.select(place.alias("row"), F.col(key).alias("key"), content.alias("text"))
    except AnalysisException:
        folder = new_work_folder(documents.sparkSession, "documents")
        documents.select(F.col(key), F.col(text)).write.parquet(folder)
        return located(documents.sparkSession.read.parquet(folder), key, text)


def remove_repeated_passages(
    documents: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text without the bytes of strings that also start anywhere else.

    Texts are compared as UTF-8 bytes. A byte goes if it lies in a string of ``length``
    bytes that starts at another place too, in this text or another one, overlapping or
    not. Matches lie within one text, and are sought in the texts as they came: where a
    passage occurs twice, both copies go.

    Returns ``key``, ``n_bytes``, ``removed`` (structs of start and end, in bytes, for each
    stretch removed) and ``kept`` (the remaining bytes; a cut can part the bytes of a
    character). A null text counts as empty. Every row is a text of its own, repeated ones
    included, which then hold each other's passages. Other columns are left out; an empty
    table gives no rows.
    """
    if not GRAM <= length <= 255:
        raise ValueError(f"the length must be from {GRAM} to 255 bytes")
    spark = documents.sparkSession
    folder = new_work_folder(spark, "repeated-passages")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = located(documents, key, text)
    anchors = written("anchors", find_anchors(rows, length))
    # Counts are written before they are joined: adaptive execution can then split frequent anchors.
    often = written("often", anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"))
    anchors = written("repeated", anchors.join(often, "anchor", "left_semi"))

    # Equal contexts share their result: of any number of copies two are sorted.
    copy = F.struct("row", "start", "size")
    contexts = written(
        "contexts",
        anchors.groupBy("anchor", "context").agg(F.min(copy).alias("one"), F.max(copy).alias("other")),
    )
    kinds = written("kinds", contexts.groupBy("anchor").agg(F.count("*").alias("kinds")))
    # A context that is the only one of its anchor repeats just itself, so it can go with its
    # neighbours in the text. Others go where all contexts of their anchor go.
    alone = F.col("kinds") == 1
    dealt = written("dealt", contexts.join(kinds, "anchor").withColumn(
        "by", F.when(alone, F.xxhash64("one.row")).otherwise(F.xxhash64("anchor"))
    ).withColumn("bytes", 2 * (F.col("one.size") + F.when(alone, 0).otherwise(length))))
    total = dealt.agg(F.sum("bytes")).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_BYTES))

    def wanted(which: str, reported: bool) -> Column:
        shard = F.pmod("by", F.lit(shards)).cast("int").alias("shard")
        place = [F.col(f"{which}.{name}").alias(name) for name in ("row", "start", "size")]
        return F.struct(*place, shard, "anchor", "context", F.lit(reported).alias("reported"))

    both = F.array(wanted("one", True), wanted("other", False))
    asked = dealt.select(F.explode(F.when(F.col("one") == F.col("other"), F.slice(both, 1, 1)).otherwise(both)).alias("w"))
    asked = asked.groupBy("w.row").agg(
        F.collect_list(F.struct("w.shard", "w.start", "w.size", "w.anchor", "w.context", "w.reported")).alias("wanted")
    )
    passages = cut_passages(rows.join(asked, "row"), length)
    found = written("found", sort_shards(passages.repartition(shards, "shard").sortWithinPartitions("shard"), length))

    begin = F.col("start") + F.col("first")
    spans = anchors.join(found, ["anchor", "context"]).groupBy("row").agg(
        F.collect_list(F.struct(begin.alias("start"), (F.col("start") + F.col("last") + length - 1).alias("end"))).alias("spans")
    )
    key_type = documents.schema[key].dataType.simpleString()
    return rows.join(spans, "row", "left").select("key", "text", "spans").mapInArrow(
        without_spans, f"`{key}` {key_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text less its spans, which may overlap."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for value, spans in zip(batch.column(1), batch.column(2)):
            text, merged = value.as_py(), []
            for span in sorted(spans.as_py() or (), key=lambda span: span["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            borders = [0, *(border for span in merged for border in (span["start"], span["end"])), len(text)]
            sizes.append(len(text))
            removed.append(merged)
            kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column(0), pa.array(sizes), pa.array(removed, spans_type), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "removed", "kept"])
