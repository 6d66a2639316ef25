"""Periodic runs of words: stretches that repeat the same few words over and over.

Two places of a text form a maximal pair when the same words follow them for a
while, but different words stand before them and after that while. Where the places
lie close enough for the copies to overlap, the pair is a run, with their distance
as its period. Pairs are read off the tree of LCP intervals of the text's suffix
array, from the longest common words to the shortest.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are searched together until they hold this many words, to bound memory.
BLOCK_WORDS = 200_000
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_periodic_runs(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = 24,
    min_periods: int = 3,
) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to one period.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch
    of at least ``min_words`` words and ``min_periods`` periods in which words one
    (smallest) period apart are equal, and which no neighbouring word extends.

    Returns ``key``, ``runs`` (structs of start, length and period, by start and then
    period) and ``collapsed``: the words that no run holds beyond its first period,
    joined by single spaces. A null text counts as empty: it has no runs and an empty
    ``collapsed``. Every row is searched for itself, repeated keys included; other
    columns are left out and an empty table gives no rows. A task holds one text and
    up to about ``BLOCK_WORDS`` words more.
    """
    if min_periods < 2:
        raise ValueError(f"a run has at least two periods, not {min_periods}")
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = (
        f"`{key}` {documents.schema[key].dataType.simpleString()}, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, texts = 0, 0, []
            for at, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py().split())
                held += len(texts[-1])
                if held < BLOCK_WORDS and at < batch.num_rows:
                    continue
                runs = runs_of(texts, min_words, min_periods)
                collapsed = [b" ".join(collapse(words, found)) for words, found in zip(texts, runs)]
                found = [[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text in runs]
                columns = [
                    batch.column(0).slice(first, at - first),
                    pa.array(found, RUNS_TYPE),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "runs", "collapsed"])
                first, held, texts = at, 0, []

    return rows.mapInArrow(search, schema)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def runs_of(texts: list[list[bytes]], min_words: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text."""
    # In a run, the words from its start and those from one period on agree for at least so long.
    shared = max(1, -(-min_words * (min_periods - 1) // min_periods))
    # A word's number is the place where it first occurs, so texts have no number in common.
    numbers, first = [], 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter(map(seen.setdefault, words, count(first)), np.int64, len(words)))
        first += len(words) + 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    chosen = [i for i in texts_with_repeats(numbers, shared) if len(numbers[i]) >= min_words]
    if not chosen:
        return runs
    # Each text ends in a number of its own, which no common words can reach across.
    ends = np.cumsum([len(numbers[i]) + 1 for i in chosen])
    joined = np.concatenate([np.append(numbers[i], -1 - i) for i in chosen])
    for start, length, period in maximal_pairs(joined, shared, min_words, min_periods):
        at = int(np.searchsorted(ends, start, "right"))
        runs[chosen[at]].append((start - int(ends[at - 1] if at else 0), length, period))
    for found in runs:
        found.sort(key=lambda run: (run[0], run[2]))
    return runs


def texts_with_repeats(numbers: list[np.ndarray], shared: int) -> list[int]:
    """The texts in which some ``shared`` words in a row may occur twice; no other has runs."""
    lengths = [len(x) for x in numbers]
    joined = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
    if len(joined) < shared:
        return []
    hashes = (joined + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    windows = np.zeros(len(hashes) - shared + 1, np.uint64)
    for i in range(shared):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(windows)]
    order = np.argsort(windows)
    twice = order[1:][windows[order[1:]] == windows[order[:-1]]]
    return np.unique(np.searchsorted(np.cumsum(lengths), twice, "right")).tolist()


def suffix_array(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many numbers each shares with the one before it.

    Ranks by the first 1, 2, 4, ... numbers are refined until no two are equal.
    """
    ranks, step = [np.unique(numbers, return_inverse=True)[1].astype(np.int32)], 1
    while ranks[-1].max() < len(numbers) - 1:
        pairs = ranks[-1].astype(np.int64) << 32
        pairs[:-step] += ranks[-1][step:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.empty(len(numbers), np.int64)
    order[ranks[-1]] = np.arange(len(numbers))
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        common += (ranks[level][a + common] == ranks[level][b + common]).astype(np.int64) << level
    return order, np.append(0, common)


def maximal_pairs(
    numbers: np.ndarray, shared: int, min_words: int, min_periods: int
) -> Iterator[tuple[int, int, int]]:
    """The maximal pairs that are runs, as (start, length, period).

    Suffixes are merged from the longest common words to the shortest. Of places
    this close, only neighbours in the merged interval can be one period apart:
    those further apart on the same run have met before.
    """
    order, common = suffix_array(numbers)
    left = np.append(-1 - len(numbers), numbers[:-1])
    # Intervals of enough common words; where all places have the same word to
    # their left, there are no maximal pairs.
    starts = np.flatnonzero(common < shared)
    lowest, highest = (f.reduceat(left[order], starts) for f in (np.minimum, np.maximum))
    sizes = np.diff(np.append(starts, len(order)))
    for block in np.flatnonzero((sizes > 1) & (lowest != highest)):
        begin = starts[block]
        places = order[begin : begin + sizes[block]].tolist()
        steps = common[begin + 1 : begin + sizes[block]].tolist()
        # Open intervals, outermost first: the words in common with what follows, and the places.
        stack: list[tuple[int, list[int]]] = []
        for place, step in zip(places, [*steps, 0]):
            merged = [place]
            while stack and stack[-1][0] >= step:
                depth, others = stack.pop()
                if len(others) < len(merged):
                    others, merged = merged, others
                for i, x in enumerate(merged):
                    at = bisect(others, x)
                    neighbours = []
                    if at and (i == 0 or merged[i - 1] < others[at - 1]):
                        neighbours.append((others[at - 1], x))
                    if at < len(others) and (i + 1 == len(merged) or others[at] < merged[i + 1]):
                        neighbours.append((x, others[at]))
                    for a, b in neighbours:
                        period, length = b - a, b - a + depth
                        if length >= max(min_words, min_periods * period) and left[a] != left[b]:
                            yield a, length, period
                if 8 * len(merged) < len(others):
                    for x in merged:
                        insort(others, x)
                else:
                    others += merged
                    others.sort()
                merged = others
            stack.append((step, merged))
