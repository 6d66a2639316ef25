"""K-d trees over the letter counts of words of one length.

Replacing one letter of a word changes two letter counts by one, deleting one
changes a single count. A search therefore leaves its own side of a cut only
where a count lies next to it, and only once in each direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Lower-case a to z and the letters of Latin-1 from U+00C0 on.
LETTERS = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
INDEX = np.zeros(256, np.int64)
INDEX[LETTERS] = np.arange(len(LETTERS))
#: Candidate pairs compared at a time, to bound memory.
PAIRS = 1 << 19


def codes_of(words: np.ndarray) -> np.ndarray:
    """The words (byte strings of one length) as rows of byte values."""
    return np.ascontiguousarray(words).view(np.uint8).reshape(len(words), -1)


def letter_counts(words: np.ndarray) -> np.ndarray:
    codes, width = codes_of(words), len(LETTERS)
    cells = INDEX[codes] + np.arange(len(words))[:, None] * width
    return np.bincount(cells.ravel(), minlength=len(words) * width).reshape(-1, width).astype(np.int32)


@dataclass
class LetterTree:
    """Cuts as nested (letter, highest count of the lower side, lower, higher); leaves by number."""

    root: tuple | int = 0
    leaves: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def grow(cls, counts: np.ndarray, leaf_size: float) -> LetterTree:
        """A tree whose leaves hold at most ``leaf_size`` rows, or rows that are all equal."""
        tree = cls()
        tree.root = tree._cut(counts, np.arange(len(counts)), leaf_size)
        return tree

    def _cut(self, counts: np.ndarray, rows: np.ndarray, leaf_size: float) -> tuple | int:
        if len(rows) > leaf_size:
            here = counts[rows]
            letter = int(here.var(axis=0).argmax())
            cut = int(np.floor(here[:, letter].mean()))
            higher = here[:, letter] > cut
            if higher.any():
                return letter, cut, *(self._cut(counts, rows[side], leaf_size) for side in (~higher, higher))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def reach(self, counts: np.ndarray, more: bool, fewer: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that may get there by an edit.

        The edit may add one to some count (``more``), take one from another
        (``fewer``), or both. Without either, rows reach their own leaves.
        """
        spent = -2
        rows = np.arange(len(counts))
        raised, lowered = (np.full(len(counts), -1 if allowed else spent) for allowed in (more, fewer))
        ahead = [(self.root, rows, raised, lowered)]
        while ahead:
            node, rows, raised, lowered = ahead.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, cut, low_side, high_side = node
            value = counts[rows, letter] + (raised == letter) - (lowered == letter)
            low = value <= cut
            up, down = (value == cut) & (raised == -1), (value == cut + 1) & (lowered == -1)
            for side, own, cross in ((low_side, low, down), (high_side, ~low, up)):
                both = own | cross
                moved = cross[both]
                now_raised, now_lowered = raised[both], lowered[both]
                (now_lowered if side is low_side else now_raised)[moved] = letter
                ahead.append((side, rows[both], now_raised, now_lowered))


def one_replaced(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the byte rows differ in exactly one place."""
    return (words != others).sum(axis=1) == 1


def one_deleted(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the rows of ``words`` become those of ``others`` by losing one byte."""
    same = np.ones((len(words), 1), bool)
    before = np.hstack([same, np.logical_and.accumulate(words[:, :-1] == others, axis=1)])
    after = np.hstack([np.logical_and.accumulate((words[:, 1:] == others)[:, ::-1], axis=1)[:, ::-1], same])
    return (before & after).any(axis=1)


class WordSearch:
    """Finds words of one length that a given word becomes by one edit."""

    def __init__(self, words: np.ndarray, leaf_size: int = 16):
        self.words, self.codes = words, codes_of(words)
        self.counts = letter_counts(words)
        self.tree = LetterTree.grow(self.counts, leaf_size)

    def near(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of ``words`` and of the own words near them, pair by pair.

        ``words`` are as long as the own words, or one letter longer.
        """
        codes, own = codes_of(words), self.codes
        same_length = codes.shape[1] == own.shape[1]
        differ_by_one = one_replaced if same_length else one_deleted
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def verified() -> tuple[np.ndarray, np.ndarray]:
            asked, found = map(np.concatenate, zip(*held))
            right = differ_by_one(codes[asked], own[found])
            return asked[right], found[right]

        for leaf, rows in self.tree.reach(letter_counts(words), more=same_length, fewer=True):
            inside = self.tree.leaves[leaf]
            step = max(1, PAIRS // len(inside))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                held.append((np.repeat(part, len(inside)), np.tile(inside, len(part))))
                size += len(part) * len(inside)
                if size >= PAIRS:
                    yield verified()
                    held, size = [], 0
        if held:
            yield verified()
