"""Suffix arrays with common prefixes by external induced sorting.

A suffix is of the lower kind when it is less than its successor, else of the
higher kind. The lower ones that follow a higher one split a text into substrings.
Ranked, these make a shorter text, which is sorted first, by the same means while
it is large. Its order yields that of all higher suffixes and then of all lower
ones: whatever is taken from a queue in order puts its predecessor back into it.

The queues keep their tuples of symbol, place and common prefix on disk beyond a
bound, so only the text itself and one bucket of a queue are in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from tempfile import TemporaryDirectory

import numpy as np

#: Texts of up to this many symbols are sorted by doubling instead.
SMALL = 1 << 21
#: Tuples that a queue keeps in memory, and buckets that it deals them to.
HELD = 1 << 21
BUCKETS = 256
TUPLE = np.dtype([("key", "<u4"), ("at", "<u4"), ("common", "<i2")], align=True)
#: Common prefixes are counted so far.
MOST_COMMON = 255


def order_of(keys: np.ndarray) -> np.ndarray:
    """The stable order of ``keys``; those that lie close together are sorted by counting."""
    if len(keys) and keys.max() - (least := keys.min()) < 1 << 16:
        keys = (keys - least).astype(np.uint16)
    return np.argsort(keys, kind="stable")


class SpillingQueue:
    """A priority queue of tuples; those with equal keys leave in the order they came in."""

    def __init__(self, folder: str, highest: int):
        self.folder = Path(folder)
        self.width = highest // BUCKETS + 1
        self.waiting: dict[int, list[np.ndarray]] = {}
        self.held = 0
        self.bucket = -1
        self.front = np.zeros(0, TUPLE)

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples whose keys are at least those of the last ones taken."""
        buckets = tuples["key"] // self.width
        order = order_of(buckets)
        tuples, buckets = tuples[order], buckets[order]
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        for part, bucket in zip(np.split(tuples, cuts), buckets[np.append(0, cuts)] if len(buckets) else ()):
            if bucket == self.bucket:
                part = part[order_of(part["key"])]
                self.front = np.insert(self.front, np.searchsorted(self.front["key"], part["key"], "right"), part)
            else:
                self.waiting.setdefault(int(bucket), []).append(part)
                self.held += len(part)
        if self.held > HELD:
            for bucket, parts in self.waiting.items():
                with open(self.folder / str(bucket), "ab") as file:
                    np.concatenate(parts).tofile(file) if parts else None
                self.waiting[bucket] = []
            self.held = 0

    def load(self) -> bool:
        """Make sure that ``front`` has the next tuples; false at the end."""
        while not len(self.front) and self.waiting:
            self.bucket = min(self.waiting)
            parts = self.waiting.pop(self.bucket)
            self.held -= sum(map(len, parts))
            file = self.folder / str(self.bucket)
            if file.exists():
                parts.insert(0, np.fromfile(file, TUPLE))
                file.unlink()
            tuples = np.concatenate(parts) if parts else self.front
            self.front = tuples[order_of(tuples["key"])]
        return len(self.front) > 0


def refine(ranks: np.ndarray, rows: np.ndarray, by: np.ndarray) -> None:
    """Order rows of equal rank by ``by`` (under 2**31). A rank is the number of lesser rows."""
    keys = ranks[rows] << 31 | by
    order = np.argsort(keys)
    keys = keys[order]
    first_equal = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    old = keys[first_equal] >> 31
    first_of_rank = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), first_equal, 0))
    ranks[rows[order]] = np.repeat(old + first_equal - first_of_rank, np.diff(np.append(first_equal, len(keys))))


def tied(ranks: np.ndarray) -> np.ndarray:
    """The rows that share their rank with another."""
    return np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)


def ranks_by_doubling(symbols: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``reach`` symbols or more."""
    ranks, step = np.zeros(len(symbols), np.int64), 1
    refine(ranks, np.arange(len(symbols)), symbols.astype(np.int64))
    while step < reach and len(rows := tied(ranks)):
        next_ranks = np.append(ranks + 1, np.zeros(step, np.int64))[rows + step]
        refine(ranks, rows, next_ranks)
        step *= 2
    return ranks


def ranks_of_substrings(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ranks of substrings, of which the longer is less if it begins with the other.

    A substring may reach over the end of the text, which is less than any symbol.
    """
    ranks, done = np.zeros(len(starts), np.int64), 0
    beyond = int(symbols.max()) + 2
    together = max(1, 31 // beyond.bit_length())
    rows = np.arange(len(starts))
    while len(rows):
        by = np.zeros(len(rows), np.int64)
        for i in range(done, done + together):
            inside = i < lengths[rows]
            at = starts[rows] + i
            symbol = np.where(at < len(symbols), symbols[np.minimum(at, len(symbols) - 1)].astype(np.int64) + 1, 0)
            by = by << beyond.bit_length() | np.where(inside, symbol, beyond)
        refine(ranks, rows, by)
        done += together
        ties = np.bincount(ranks[rows], minlength=len(ranks))
        longer = np.zeros(len(ranks), bool)
        longer[ranks[rows[lengths[rows] > done]]] = True
        rows = rows[(ties[ranks[rows]] > 1) & longer[ranks[rows]]]
    return ranks


def eights_of(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the text."""
    padded = np.append(text, np.zeros(MOST_COMMON + 8, np.uint8))
    return np.ndarray(len(padded) - 7, "<u8", padded.data, strides=(1,))


def common_prefixes(eights: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``MOST_COMMON``."""
    common = np.full(len(a), MOST_COMMON, np.int64)
    rows = np.arange(len(a))
    for done in range(0, MOST_COMMON, 8):
        differ = eights[a[rows] + done] ^ eights[b[rows] + done]
        apart = differ != 0
        lowest_bit = np.frexp((differ[apart] & -differ[apart]).astype(np.float64))[1] - 1
        common[rows[apart]] = done + lowest_bit // 8
        rows = rows[~apart]
        if not len(rows):
            break
    to_end = len(eights) - MOST_COMMON - 1 - np.maximum(a, b)
    return np.minimum(np.minimum(common, MOST_COMMON), to_end).astype(np.int16)


def common_with_lesser(eights: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """What each suffix at the rising ``places[order]`` shares with the one before it; 0 for the first.

    Where a passage occurs twice, its suffixes mostly follow those of the other copy, all
    at the same distance. Both copies then end together, so only the last one is compared.
    """
    lesser = np.empty(len(places), np.int64)
    lesser[order[1:]] = places[order[:-1]]
    lesser[order[0]] = places[order[0]]
    gap = np.diff(places)
    follows = (np.diff(lesser) == gap) & (gap <= 8)
    follows[max(order[0] - 1, 0) : order[0] + 1] = False
    rows = np.flatnonzero(follows)
    differ = eights[places[rows]] ^ eights[lesser[rows]]
    follows[rows] = differ << (64 - 8 * gap[rows]).astype(np.uint64) == 0
    last = np.append(~follows, True)
    ends = np.flatnonzero(last)
    of = ends[np.cumsum(last) - last]
    common = np.zeros(len(places), np.int64)
    common[ends] = common_prefixes(eights, places[ends], lesser[ends])
    common = np.minimum(common[of] + places[of] - places, MOST_COMMON)
    common[order[0]] = 0
    return common[order].astype(np.int16)


def induce(
    symbols: np.ndarray, lower: np.ndarray, sources: np.ndarray, common: np.ndarray | None, of_lower: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All suffixes of one kind, merged in order with the ``sources``, which are of the other.

    Yields places, whether they are sources, and what each has in common with the one
    before it. Higher suffixes come in rising order, lower ones (``of_lower``) in falling.
    ``common`` has this for the sources; without it, common prefixes are left out.
    """
    highest = int(symbols.max())
    eights = None if common is None else eights_of(symbols)

    def keys(at: np.ndarray, source: int) -> np.ndarray:
        symbol = symbols[at].astype(np.int64)
        return 2 * (highest - symbol if of_lower else symbol) + source

    def tuples(key: np.ndarray, at: np.ndarray, shared: np.ndarray | int) -> np.ndarray:
        made = np.empty(len(at), TUPLE)
        made["key"], made["at"], made["common"] = key, at, shared
        return made

    #: For each symbol, the least common prefix since it was last put into the queue.
    least = np.full(highest + 1 if common is not None else 0, MOST_COMMON, np.int16)
    last, look = None, 1024
    with TemporaryDirectory() as folder:
        queue = SpillingQueue(folder, 2 * highest + 1)
        if not of_lower:
            # The end of the text is less than all suffixes; its predecessor is of the higher kind.
            end = np.array([len(symbols) - 1])
            queue.push(tuples(keys(end, 0), end, 0))
        for at in range(0, len(sources), HELD):
            part = sources[at : at + HELD]
            queue.push(tuples(keys(part, 1), part, 0 if common is None else common[at : at + HELD]))
        while queue.load():
            taken = queue.front[:look]
            at, key = taken["at"].astype(np.int64), taken["key"].astype(np.int64)
            before = at - 1
            induces = (at > 0) & (lower[before] == of_lower)
            new_keys = np.where(induces, keys(before, 0), np.iinfo(np.int64).max)
            # As far as nothing put back belongs before what is taken.
            late = np.flatnonzero(key[1:] > np.minimum.accumulate(new_keys)[:-1])
            size = late[0] + 1 if len(late) else len(taken)
            look = max(1024, 2 * size)
            at, key, shared = at[:size], key[:size], taken["common"][:size].copy()
            induces, before, new_keys = induces[:size], before[:size], new_keys[:size]
            queue.front = queue.front[size:]
            if common is not None:
                # Stored values hold for equal keys; where the key changes, suffixes are compared.
                previous_key = np.append(-1 if last is None else last[0], key[:-1])
                changed = np.flatnonzero(previous_key != key)
                previous = np.append(0 if last is None else last[1], at[:-1])
                same = previous_key[changed] >> 1 == key[changed] >> 1
                shared[changed] = 0
                shared[changed[same]] = common_prefixes(eights, at[changed[same]], previous[changed[same]])
                last = key[-1], at[-1]
            yield at, (key & 1).astype(bool), shared
            new_common = np.zeros(size, np.int16)
            if common is not None:
                symbol_before = np.where(induces, symbols[before], -1)
                lowest = shared.min()
                present = np.flatnonzero(np.bincount(symbol_before + 1, minlength=2)[1:])
                others = np.ones(len(least), bool)
                others[present] = False
                least[others] = np.minimum(least[others], lowest)
                to_end = np.append(shared, np.int16(MOST_COMMON))
                for symbol in present:
                    of = np.flatnonzero(symbol_before == symbol)
                    lows = np.minimum.reduceat(to_end, np.append(0, of + 1))
                    lows[0] = min(lows[0], least[symbol])
                    new_common[of] = np.minimum(lows[:-1] + 1, MOST_COMMON)
                    least[symbol] = lows[-1]
            queue.push(tuples(new_keys[induces], before[induces], new_common[induces]))


def split_places(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are of the lower kind, and the lower ones that follow a higher one."""
    change = np.sign(np.diff(symbols.astype(np.int64)))
    decided = np.append(np.where(change != 0, np.arange(len(change)), len(change)), len(change))
    following = np.minimum.accumulate(decided[::-1])[::-1]
    lower = np.append(change, -1)[following] > 0
    return lower, np.flatnonzero(lower[1:] & ~lower[:-1]) + 1


def ranks_of_splits(symbols: np.ndarray, splits: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of the suffixes at ``splits`` by their first ``reach`` symbols or more."""
    lengths = np.append(np.diff(splits) + 1, len(symbols) - splits[-1] + 1)
    ranks = ranks_of_substrings(symbols, splits, lengths)
    if not len(tied(ranks)):
        return ranks
    # Splits are two symbols apart or more.
    reach = (reach + 1) // 2
    if len(ranks) <= SMALL:
        return ranks_by_doubling(ranks, reach)
    order = np.concatenate([at for at, _, _ in sorted_suffixes(ranks, reach, with_common=False)])[::-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def sorted_suffixes(
    symbols: np.ndarray, reach: int, with_common: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All suffixes in falling order of their first ``reach`` symbols or more.

    Yields places, whether they are of the higher kind, and how many symbols (at most
    ``MOST_COMMON``) each suffix shares with the one yielded before it.
    """
    if not len(symbols):
        return
    lower, splits = split_places(symbols)
    common = np.zeros(0, np.int16) if with_common else None
    if len(splits):
        order = np.argsort(ranks_of_splits(symbols, splits, reach))
        if with_common:
            common = common_with_lesser(eights_of(symbols), splits, order)
        splits = splits[order]
    higher, shared = [], []
    for at, source, in_common in induce(symbols, lower, splits, common, of_lower=False):
        higher.append(at[~source])
        shared.append(in_common[~source])
    falling = np.concatenate(higher)[::-1]
    common = np.append(np.int16(0), np.concatenate(shared)[::-1][:-1]) if with_common else None
    yield from induce(symbols, lower, falling, common, of_lower=True)


def repeated_places(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text``, whether its next ``length`` symbols also start elsewhere."""
    if not 0 < length <= MOST_COMMON:
        raise ValueError(f"the length must be from 1 to {MOST_COMMON}")
    repeated, last = np.zeros(len(text), bool), 0
    for at, _, common in sorted_suffixes(text, length):
        again = common >= length
        repeated[at[again]] = True
        repeated[np.append(last, at[:-1])[again]] = True
        last = at[-1]
    return repeated
