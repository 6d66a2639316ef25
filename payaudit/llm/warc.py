"""Web pages as WARC archives: a deterministic sharded writer and a reader.

Records are sorted by page id and sharded by fixed ranges of ids, so a page lies
in the same file at the same place whatever the cluster. Within a shard a new
file begins once the compressed size reaches a limit. Tasks write under temporary
names; files get their final names only after all tasks have ended, and the
manifest that readers go by is written last.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.sources.workspace import new_work_folder

FILE_BYTES = 64 << 20
#: A shard is written by one task, which begins new files by size.
IDS_PER_SHARD = 2500
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:x-page:"
#: At most so many tasks read archives; more files are dealt over them.
READERS = 10_000
#: Rows go back to Spark when they hold this many bytes of payload.
BATCH_BYTES = 8 << 20


def find_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """(key, digest, refers_to) of the payloads that a page with a smaller id has already."""
    spark = pages.sparkSession
    folder = new_work_folder(spark, "page-digests")
    data = F.col(payload).cast("binary")
    pages.filter(F.octet_length(data) >= REVISIT_BYTES).select(
        F.col(key).alias("key"), F.sha2(data, 256).alias("digest")
    ).write.parquet(f"{folder}/pages")
    digests = spark.read.parquet(f"{folder}/pages")
    digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).filter(
        "n > 1"
    ).drop("n").write.parquet(f"{folder}/repeated")
    # Read back, so that adaptive execution can split a payload shared by many pages.
    repeated = spark.read.parquet(f"{folder}/repeated")
    return digests.join(repeated, "digest").filter("key > refers_to").select(
        "key", "digest", "refers_to"
    ).distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per page to gzip-compressed WARC files in ``folder``.

    ``folder`` must be new and on storage that all executors reach. Of equal
    payloads of at least ``REVISIT_BYTES`` the page with the smallest id becomes
    a response record and later ids revisit it; shorter payloads are always
    responses. A null payload is written as empty, a null url is left out, and
    rows that repeat an id are all written. ``key`` holds whole numbers; pages
    without one come first. ``date`` is the records' date. Other columns are
    left out. An empty table gives an empty manifest. A file that has reached
    ``file_bytes``, compressed, takes no further record.

    A run that was stopped leaves no manifest, so its folder reads as missing.
    """
    spark = pages.sparkSession
    whole = pages.select(
        F.col(key).alias("key"), F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("digest"),
        F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # A revisit's reference travels as a row of its own, just before its page:
    # payloads are shuffled once, by the sort, and never joined. It names the
    # payload that it stands for, since other rows of the page may hold another.
    references = find_revisits(pages, key, payload).select(
        "key", "refers_to", "digest",
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
    )
    rows = whole.union(references).withColumn("shard", F.floor(F.col("key") / IDS_PER_SHARD))
    ordered = rows.repartitionByRange("shard").sortWithinPartitions(
        "shard", "key", F.col("refers_to").isNull(), "url", "payload"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(folder, date, file_bytes)
        referring, references = None, {}
        for batch in batches:
            for row in zip(*batch.columns):
                page, refers_to, digest, address, data, shard = (value.as_py() for value in row)
                if page != referring:
                    referring, references = page, {}
                if refers_to is not None:
                    references[digest] = refers_to
                    continue
                original = references.get(hashlib.sha256(data).hexdigest()) if references else None
                writer.add(shard, page, address, data, original)
        writer.roll()
        yield pa.RecordBatch.from_pylist(writer.files, schema=FILES)

    ordered.mapInArrow(write, "file string, written string, records long, bytes long").write.parquet(
        f"{folder}/written"
    )

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, written in zip(batch["file"], batch["written"]):
                move_once(f"{folder}/_temporary/{written}", f"{folder}/{file}")
            yield batch[["file", "records", "bytes"]]

    written = spark.read.parquet(f"{folder}/written")
    written.mapInPandas(publish, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")


FILES = pa.schema([("file", pa.string()), ("written", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


def move_once(source: str, target: str) -> None:
    """Rename a file; does nothing when an earlier attempt has done it."""
    files, path = FileSystem.from_uri(source)
    if files.get_file_info(path).is_file:
        files.move(path, FileSystem.from_uri(target)[1])


class ShardWriter:
    """Writes the records of one task, in order, and lists the finished files."""

    def __init__(self, folder: str, date: str, file_bytes: int):
        self.folder, self.date, self.file_bytes = folder, date, file_bytes
        self.files: list[dict] = []
        self.shard, self.number, self.out = None, -1, None

    def add(self, shard: int | None, page: int | None, url: str | None, data: bytes, original: int | None) -> None:
        if self.out is None or shard != self.shard or self.size >= self.file_bytes:
            self.roll()
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard = shard
            self._open()
        record = gzip.compress(page_record(page, url, data, original, self.date), mtime=0)
        self.out.write(record)
        self.size += len(record)
        self.records += 1

    def _open(self) -> None:
        name = "none" if self.shard is None else f"{self.shard:012d}"
        self.file = f"pages-{name}-{self.number:05d}.warc.gz"
        # Another attempt at the same task must not write to the same file.
        self.written = f"{self.file}.{uuid.uuid4().hex}"
        files, path = FileSystem.from_uri(f"{self.folder}/_temporary/{self.written}")
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.size, self.records = 0, 0

    def roll(self) -> None:
        """Finish the current file."""
        if self.out is not None:
            self.out.close()
            self.files.append(
                {"file": self.file, "written": self.written, "records": self.records, "bytes": self.size}
            )
            self.out = None


def page_record(page: int | None, url: str | None, data: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``original``."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(data)}\r\n\r\n"
    ).encode()
    block = http if original is not None else http + data
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_PREFIX}{'' if page is None else page}>",
        "WARC-Date": date,
    }
    if url is not None:
        # Escapes only what a header line cannot hold, and the escape sign itself.
        headers["WARC-Target-URI"] = "".join(quote(c) if c == "%" or c.isspace() else c for c in url)
    headers["WARC-Payload-Digest"] = f"sha256:{hashlib.sha256(data).hexdigest()}"
    headers["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    if original is not None:
        headers["WARC-Refers-To"] = f"<{RECORD_PREFIX}{original}>"
        headers["WARC-Profile"] = REVISIT_PROFILE
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest in ``folder`` lists.

    Columns: ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to`` (the page that a revisit repeats), ``payload_bytes`` and
    ``payload_digest`` (SHA-256 in hex, both of the full payload), and ``payload``,
    which is null for revisits. Fails when a block or payload does not have the
    digest that its header tells.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                system, path = FileSystem.from_uri(f"{folder}/{file}")
                held, size = [], 0
                with system.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    while record := read_record(stream):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if size >= BATCH_BYTES or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema=RECORDS)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=RECORDS)

    # With a stated number of tasks, adaptive execution does not merge these few rows into one.
    return files.repartition(max(1, min(files.count(), READERS))).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary",
    )


RECORDS = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]
)


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line; names in lower case."""
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def page_of(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_PREFIX)
    return int(number) if number else None


def read_record(stream: BinaryIO) -> dict | None:
    """The next record, or nothing at the end of the file."""
    if not stream.readline():
        return None
    headers = read_headers(stream)
    block = stream.read(int(headers["content-length"]))
    stream.read(4)  # the two line breaks after a block
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    revisit = headers["warc-type"] == "revisit"
    whole = revisit or hashlib.sha256(payload).hexdigest() == digest
    if not whole or headers["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"record {headers['warc-record-id']} does not have its digest")
    sizes = [line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return {
        "page_id": page_of(headers["warc-record-id"]),
        "url": unquote(headers["warc-target-uri"]) if "warc-target-uri" in headers else None,
        "record_type": headers["warc-type"],
        "refers_to": page_of(headers.get("warc-refers-to")),
        "payload_bytes": int(sizes[0].partition(b":")[2]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }
