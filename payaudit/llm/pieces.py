"""SentencePiece encoding and decoding in numpy, for BPE models.

Words are encoded by a Viterbi pass from left to right in which thousands of
distinct words advance together. For every end position the substrings
before it are looked up by hash among the sorted pieces, and the last piece of
the best path is stored as a backpointer. A BPE model allows exactly one path:
two neighbouring pieces may stand together only if merging by rank would not
have joined text across their border. So the pass gives the ids that merging
gives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A word with the spaces before it, spaces alone, or one tab or line break.
#: No piece reaches over such borders.
WORD = re.compile(rf"{SPACE}*[^{SPACE}\t\n]+|{SPACE}+|[\t\n]")
#: Longer words, and those with repeated spaces or unknown characters, are
#: merged one at a time.
LONGEST = 48
#: Words remembered by a task, and characters encoded at a time.
MAX_WORDS = 400_000
BLOCK_CHARS = 1_000_000
#: Texts whose ids and decoded text are held at a time.
ROWS = 1000
#: New words encoded together, and bits that number the remembered pairs of pieces.
WORDS_TOGETHER = 1 << 13
PAIR_BITS = 19
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1) << 40


@dataclass
class PieceModel:
    """The pieces of a model and what encoding needs to know of them.

    ``rank`` orders merges (lower first). ``left`` and ``right`` are the two
    pieces that a piece is merged from last, or -1 for single characters.
    ``keys`` are the sorted hashes of all pieces and ``ids`` the ids in that order.
    """

    pieces: list[str]
    bytes_from: int
    known: dict[str, int]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    keys: np.ndarray
    ids: np.ndarray

    def __post_init__(self) -> None:
        # Most substrings are no pieces; a table over the hashes' first bits
        # rules most of these out before the sorted keys are searched.
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(self.possible[hashes >> np.uint64(44)])
        sought = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
        hit = self.keys[at] == sought
        found[maybe[hit]] = self.ids[at[hit]]
        return found


def load_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model that keeps text as it is but for spaces."""
    processor = SentencePieceProcessor(model_file=path)
    size = len(processor)
    pieces = [processor.id_to_piece(i) for i in range(size)]
    plain = [
        i for i in range(size)
        if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))
    ]
    if processor.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE}{SPACE}x":
        raise ValueError("only models that leave text unchanged and add a space before it are supported")
    if any(len(WORD.findall(pieces[i])) > 1 for i in plain):
        raise ValueError("pieces that reach over white space are not supported")
    byte_ids = [i for i in range(size) if processor.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no pieces for single bytes")

    known = {pieces[i]: i for i in plain}
    scores = np.array([processor.get_score(i) for i in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
    length = np.array([len(piece) for piece in pieces])
    hashes = np.array([hash_text(piece) for piece in pieces], np.uint64)
    order = np.array(sorted(plain, key=lambda i: hashes[i]))
    left, right = np.full(size, -1), np.full(size, -1)
    model = PieceModel(
        pieces, byte_ids[0], known, rank, left, right, length, hashes, hashes[order], order
    )
    for i in plain:
        if length[i] > 1:
            merged, last = merge(pieces[i], model)
            if len(merged) == 1:
                left[i], right[i] = (known[part] for part in last)
    return model


def hash_text(text: str) -> int:
    value = 0
    for char in text:
        value = (value * int(BASE) + ord(char) + 1) & 0xFFFFFFFFFFFFFFFF
    return value


def merge(word: str, model: PieceModel) -> tuple[list[str], tuple[str, str] | None]:
    """Join neighbours by rank, leftmost first; also tells the two parts joined last."""
    parts: list[str | None] = list(word)
    following = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    known, rank = model.known, model.rank

    def option(at: int) -> tuple[int, int, str, str] | None:
        if 0 <= at and following[at] < len(parts):
            first, second = parts[at], parts[following[at]]
            piece = known.get(first + second)
            if piece is not None:
                return int(rank[piece]), at, first, second
        return None

    heap = [found for at in range(len(parts)) if (found := option(at))]
    heapify(heap)
    last = None
    while heap:
        _, at, first, second = heappop(heap)
        then = following[at]
        if parts[at] != first or then >= len(parts) or parts[then] != second:
            continue  # one of the two has been joined to another since
        last = first, second
        parts[at], parts[then] = first + second, None
        following[at] = following[then]
        if following[at] < len(parts):
            before[following[at]] = at
        for found in (option(before[at]), option(at)):
            if found:
                heappush(heap, found)
    return [part for part in parts if part is not None], last


def merged_ids(word: str, model: PieceModel) -> list[int]:
    """Ids of one word; characters that no piece has become bytes."""
    ids: list[int] = []
    for part in merge(word, model)[0]:
        if part in model.known:
            ids.append(model.known[part])
        else:
            ids += [model.bytes_from + byte for byte in part.encode("utf-8")]
    return ids


def may_stand_together(a: np.ndarray, b: np.ndarray, model: PieceModel) -> np.ndarray:
    """Whether merging leaves each piece of ``a`` and the one of ``b`` after it apart.

    Goes back in time over the merges that formed the parts at the border. Two
    parts that touched there would have been joined if their own merge came
    before the next merge of either.
    """
    apart = np.ones(len(a), bool)
    open_ = np.arange(len(a))
    a, b, limit = a.copy(), b.copy(), np.full(len(a), NEVER)
    power = power_of_base(int(model.length.max()))
    while len(open_):
        joined = model.find(model.hash[a] * power[model.length[b]] + model.hash[b])
        crossed = (joined >= 0) & (model.rank[joined] * 2 < limit)
        apart[open_[crossed]] = False
        # The later merge of the two is undone. On equal rank the left one came first.
        formed_a = np.where(model.left[a] >= 0, model.rank[a] * 2, -1)
        formed_b = np.where(model.left[b] >= 0, model.rank[b] * 2 + 1, -1)
        undo_b = formed_b > formed_a
        go_on = ~crossed & (np.maximum(formed_a, formed_b) >= 0)
        limit = np.where(undo_b, formed_b, formed_a)
        a, b = np.where(undo_b, a, model.right[a]), np.where(undo_b, model.left[b], b)
        open_, a, b, limit = open_[go_on], a[go_on], b[go_on], limit[go_on]
    return apart


@lru_cache(maxsize=4)
def power_of_base(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, BASE)]))


class Borders:
    """Tells as ``may_stand_together`` does; pairs asked for lately are remembered."""

    def __init__(self, model: PieceModel):
        self.model = model
        #: By the pair's hash: both ids and, in the last bit, the answer.
        self.answers = np.full(1 << PAIR_BITS, -1, np.int64)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a.astype(np.int64) << 31 | b
        slot = (pair.view(np.uint64) * BASE >> np.uint64(64 - PAIR_BITS)).view(np.int64)
        answer = self.answers[slot]
        new = np.flatnonzero(answer >> 1 != pair)
        if len(new):
            answer[new] = pair[new] << 1 | may_stand_together(a[new], b[new], self.model)
            self.answers[slot[new]] = answer[new]
        return answer & 1 == 1


def viterbi(words: list[str], borders: Borders) -> tuple[np.ndarray, np.ndarray]:
    """Encode words together, of which the longest come first.

    Returns a matrix with each word's ids at the end of its row, and their
    number; a word that needs bytes has 0.
    """
    model, lengths = borders.model, np.array(list(map(len, words)))
    size = int(lengths[0])
    chars = np.frombuffer("".join(word.ljust(size) for word in words).encode("utf-32-le"), np.uint32).reshape(-1, size)
    power = power_of_base(int(model.length.max()))
    prefix = np.zeros((size + 1, len(words)), np.uint64)
    for i in range(size):
        prefix[i + 1] = prefix[i] * BASE + chars[:, i] + np.uint64(1)

    last = np.full((size + 1, len(words)), -1, np.int32)
    for end in range(1, size + 1):
        todo = np.arange(np.count_nonzero(lengths >= end))
        for length in range(min(end, len(power) - 1), 0, -1):
            start = end - length
            piece = model.find(prefix[end, todo] - prefix[start, todo] * power[length])
            fits = (piece >= 0) & ((last[start, todo] >= 0) if start else True)
            rows, piece = todo[fits], piece[fits]
            if start and len(rows):
                alone = borders.apart(last[start, rows], piece)
                rows, piece = rows[alone], piece[alone]
            last[end, rows] = piece
            todo = todo[last[end, todo] < 0]
            if not len(todo):
                break

    ids, counts = np.zeros((len(words), size), np.int32), np.zeros(len(words), np.int64)
    rows, end = np.flatnonzero(last[lengths, np.arange(len(words))] >= 0), lengths.copy()
    while len(rows):
        piece = last[end[rows], rows]
        counts[rows] += 1
        ids[rows, size - counts[rows]] = piece
        end[rows] -= model.length[piece]
        rows = rows[end[rows] > 0]
    return ids, counts


class PieceEncoder:
    """Encodes texts; remembers the words of earlier ones, up to ``MAX_WORDS``."""

    def __init__(self, model: PieceModel):
        self.model, self.borders = model, Borders(model)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = defaultdict(count().__next__)
        #: Each word's ids are ``sizes`` entries of ``ids`` from ``starts`` on.
        self.ids = np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._encode(block)
                block, chars = [], 0
        if block:
            yield from self._encode(block)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > MAX_WORDS:
            self._forget()
        known = len(self.words)
        codes, counts = [], []
        for text in texts:
            words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            codes += map(self.words.__getitem__, words)
            counts.append(len(words))
        self._learn(list(islice(self.words, known, None)))
        # Ids of all words in text order: each word's run, one after the other.
        codes = np.array(codes, np.int64)
        runs = self.sizes[codes]
        ends = np.cumsum(runs)
        ids = self.ids[np.repeat(self.starts[codes] - ends + runs, runs) + np.arange(runs.sum())]
        borders = np.concatenate([[0], ends])[np.cumsum(counts)]
        return np.split(ids, borders[:-1])

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of similar length together."""
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        lengths = np.array(list(map(len, words)), np.int64)
        plain = np.array([not word.startswith(SPACE * 2) for word in words], bool) & (lengths <= LONGEST)
        longest_first = np.flatnonzero(plain)[np.argsort(-lengths[plain], kind="stable")]
        parts, end = [self.ids], len(self.ids)
        for at in range(0, len(longest_first), WORDS_TOGETHER):
            members = longest_first[at : at + WORDS_TOGETHER]
            ids, found = viterbi([words[i] for i in members], self.borders)
            parts.append(ids[np.arange(ids.shape[1]) >= ids.shape[1] - found[:, None]])
            sizes[members] = found
            starts[members] = end + np.cumsum(found) - found
            end += len(parts[-1])
        for i in np.flatnonzero(sizes == 0):
            parts.append(np.array(merged_ids(words[i], self.model), np.int32))
            starts[i], sizes[i] = end, len(parts[-1])
            end += sizes[i]
        self.ids = np.concatenate(parts)
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)


def decode_ids(ids: np.ndarray, spelled: list[bytes]) -> str:
    """The text of ids, without the space that encoding put before it."""
    return b"".join(map(spelled.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


def spell(model: PieceModel) -> list[bytes]:
    """What each id stands for; ids that stand for no text are empty."""
    spelled = [b""] * len(model.pieces)
    for piece, i in model.known.items():
        spelled[i] = piece.replace(SPACE, " ").encode("utf-8")
    for byte in range(256):
        spelled[model.bytes_from + byte] = bytes([byte])
    return spelled


def encode_pieces(
    documents: DataFrame, model: PieceModel, text: str = "text", into: str = "piece_ids"
) -> DataFrame:
    """``documents`` with the SentencePiece ids of each whole text.

    A null or empty text has no ids. Other columns and repeated rows pass
    through; an existing column named ``into`` is replaced.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_texts = PieceEncoder(model)
        for batch in batches:
            yield pd.Series(list(encode_texts(value or "" for value in batch)), dtype=object)

    return documents.withColumn(into, encode(F.col(text)))


def decode_pieces(
    documents: DataFrame, model: PieceModel, ids: str = "piece_ids", into: str = "decoded"
) -> DataFrame:
    """``documents`` with the text that SentencePiece ids stand for.

    Gives the encoded text back, except that the character U+2581, which stands
    for a space in pieces, comes back as a space. Null ids give an empty text.
    """

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelled = spell(model)
        for batch in batches:
            yield pd.Series(["" if x is None else decode_ids(x, spelled) for x in batch], dtype=object)

    return documents.withColumn(into, decode(F.col(ids)))


def round_trip_pieces(documents: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids`` and ``decoded``, as the two functions above give them.

    One pass in one Python process does both, which takes half the memory.
    """

    @F.pandas_udf("piece_ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_texts, spelled = PieceEncoder(model), spell(model)
        parts = (batch.iloc[at : at + ROWS] for batch in batches for at in range(0, len(batch), ROWS))
        for part in parts:
            ids = list(encode_texts(value or "" for value in part))
            yield pd.DataFrame({"piece_ids": ids, "decoded": [decode_ids(x, spelled) for x in ids]})

    return documents.withColumn("_pieces", there_and_back(F.col(text))).select(
        *documents.drop("piece_ids", "decoded").columns, "_pieces.*"
    )
