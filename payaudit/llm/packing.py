"""Packing tokenized documents into sequences of a fixed capacity.

Harmonic packing: a piece belongs to the class of a reciprocal of the capacity
(1, 1/2, 1/4, ...), and every sequence of a class holds a fixed number of its
pieces. Documents may be cut, so each is cut into pieces that fill their class
exactly: whole sequences first, then falling powers of two. No sequence is
padded, and every task packs its own documents without a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words (with the space before them), numbers, signs and white space: the
#: split that byte-level BPE vocabularies of this family are trained with.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Output rows go back to Spark when they hold this many bytes of ids.
BATCH_BYTES = 8 << 20


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE ``tokenizer.json``, with that file's ids.

    The file names each byte by a printable character: printable Latin-1 bytes
    by themselves, the others by the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    ranks = {
        bytes(byte_of[char] for char in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: White space of this length is cut out: the search for words would run out of stack.
#: Before a word, its last character belongs to that word.
LONG_SPACE = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}"
)


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; special tokens written in it get their own ids."""
    # The search for special tokens is slow, so it is left to texts that have any.
    special = {token for token in encoding.special_tokens_set if token in text}
    parts, done = [], 0
    for space in LONG_SPACE.finditer(text) if len(text) >= 5000 else ():
        end = space.end() - (space.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[done : space.start()], allowed_special=special, disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[space.start() : end]), np.uint32))
        done = end
    parts.append(encoding.encode_to_numpy(text[done:], allowed_special=special, disallowed_special=()))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def piece_lengths(length: int, capacity: int) -> list[int]:
    """``length`` as whole capacities followed by falling powers of two."""
    whole, rest = divmod(length, capacity)
    return [capacity] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut every document into pieces and place them in sequences.

    One row per piece: ``key``, ``start`` (the document's ids before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A document is its ids
    followed by ``end_id``; a null text counts as empty, so it has that id
    only. Rows that repeat a key are packed one by one. Other columns are
    left out; an empty table gives no rows.

    A sequence holds ``capacity`` ids or, where a task runs out of pieces of a
    class, a smaller power of two; none needs padding. ``tokenizer`` is the
    path of a byte-level BPE ``tokenizer.json`` that every executor can open.
    A repeated task gives the same sequences, as long as it reads the same
    rows in the same order.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"the capacity must be a power of two: {capacity}")
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = (
        f"`{key}` {documents.schema[key].dataType.simpleString()}, start long, length long, "
        "token_ids binary, doc_tokens long, sequence_id long, offset long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_byte_bpe(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encode, value.as_py())
                packer.add(doc, np.append(ids, end_id).astype("<u4"))
                if packer.held_bytes >= BATCH_BYTES:
                    yield to_batch(packer.take(), key_type)
        packer.close()
        if packer.rows:
            yield to_batch(packer.take(), key_type)

    return rows.mapInArrow(pack, schema)


class Packer:
    """Places pieces of one task; holds at most one open sequence per class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []
        self.held_bytes = 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            group = self.open.setdefault(length, [])
            group.append((doc, start, length, ids[start : start + length].tobytes(), len(ids)))
            start += length
            if len(group) * length == self.capacity:
                self._fill(self.open.pop(length))

    def close(self) -> None:
        """Place what is left of each class in sequences of powers of two."""
        for group in self.open.values():
            while group:
                count = 1 << (len(group).bit_length() - 1)
                self._fill(group[:count])
                group = group[count:]
        self.open = {}

    def take(self) -> list[tuple]:
        rows, self.rows, self.held_bytes = self.rows, [], 0
        return rows

    def _fill(self, pieces: list[tuple]) -> None:
        for at, piece in enumerate(pieces):
            self.rows.append((*piece, self.next_sequence, at * piece[2]))
            self.held_bytes += 4 * piece[2]
        self.next_sequence += 1


def to_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    long = pa.int64()
    types = [key_type, long, long, pa.binary(), long, long, long]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
        names=["key", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
    )
