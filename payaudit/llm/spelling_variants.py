"""Words grouped with their spelling variants: those that one edit turns into each other.

All words of one length lie in a K-d tree over their letter counts. Its upper part
deals them to regions, which tasks search with the lower parts; a word is sent to
every region that an edit of it can reach.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.llm.letter_trees import LetterTree, WordSearch, letter_counts
from payaudit.llm.samples import hash_share
from payaudit.sources.workspace import new_work_folder

#: A to Z in lower case, the letters of Western European languages as they are, all else a space.
LETTERS_ONLY = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 0xC0 else 32 for byte in range(256)
)
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000
#: Words of a region, about, and words on which the regions of all lengths are fitted.
REGION_WORDS = 20_000
SAMPLE_WORDS = 100_000
#: Words looked up together.
QUERY_WORDS = 50_000
#: What a row asks of its region: to hold the word, or to find words near it.
HOLD, SEEK = 0, 1


def count_words(documents: DataFrame, min_length: int, min_count: int, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of the words that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": list(counts.values())})

        for batch in batches:
            for value in batch.column(0):
                words = value.as_py().encode("latin-1", "replace").translate(LETTERS_ONLY).split()
                counts.update([word for word in words if len(word) >= min_length])
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    texts = documents.select(F.col(text)).dropna()
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


def as_words(column: pa.Array) -> np.ndarray:
    return np.array([word.encode("latin-1") for word in column.to_pylist()], dtype=object)


def fit_regions(words: DataFrame) -> dict[int, LetterTree]:
    """For each length of word, the cuts that part the words into regions.

    Fitted on about ``SAMPLE_WORDS`` words. The cuts only deal out the work; every
    word is held and looked up, those of lengths that the sample lacks in one region.
    """
    total = max(1, words.count())
    sample = words.filter(hash_share(F.col("word")) < SAMPLE_WORDS / total).select("word").toArrow()
    by_length: dict[int, list[bytes]] = {}
    for word in as_words(sample.column(0)):
        by_length.setdefault(len(word), []).append(word)
    size = max(1.0, REGION_WORDS * min(1.0, SAMPLE_WORDS / total))
    trees = {length: LetterTree.grow(letter_counts(np.array(of)), size) for length, of in by_length.items()}
    return {length: LetterTree(tree.root) for length, tree in trees.items()}


def send_to_regions(words: DataFrame, regions: dict[int, LetterTree]) -> DataFrame:
    """``words`` by region: once to be held, and once for each region with words that may be near."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = as_words(batch.column(0))
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            rows, region, role = [], [], []

            def add(of: np.ndarray, length: int, leaf: int, what: int) -> None:
                rows.append(of)
                region.append(np.full(len(of), length << 32 | leaf))
                role.append(np.full(len(of), what, np.int32))

            for length in np.unique(lengths).tolist():
                of = np.flatnonzero(lengths == length)
                counts = letter_counts(words[of].astype(bytes))
                tree = regions.get(length, LetterTree())
                home = np.zeros(len(of), np.int64)
                for leaf, here in tree.reach(counts, more=False, fewer=False):
                    home[here] = leaf
                    add(of[here], length, leaf, HOLD)
                # Two words of one length meet once, in the region with the lower number.
                for leaf, here in tree.reach(counts, more=True, fewer=True):
                    add(of[here[home[here] > leaf]], length, leaf, SEEK)
                for leaf, here in regions.get(length - 1, LetterTree()).reach(counts, more=False, fewer=True):
                    add(of[here], length - 1, leaf, SEEK)
            if rows:
                chosen = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(region)), pa.array(np.concatenate(role)), *(c.take(chosen) for c in batch.columns)],
                    ["region", "role", "word", "n"],
                )

    return words.select("word", "n").mapInArrow(send, "region long, role int, word string, n long")


class Region:
    """The words that one region holds, searched once all of them have arrived."""

    def __init__(self):
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.asked: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0
        self.search: WordSearch | None = None

    def take(self, role: int, words: np.ndarray, n: np.ndarray) -> None:
        if role == HOLD:
            self.held.append((words, n))
        else:
            self.asked.append((words, n))
            self.waiting += len(words)

    def answer(self) -> Iterator[pa.RecordBatch]:
        """Near words of those asked for so far; a region without words has none."""
        asked, self.asked, self.waiting = self.asked, [], 0
        if not self.held or not asked:
            return
        words, n = map(np.concatenate, zip(*asked))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            of = np.flatnonzero(lengths == length)
            yield from self._near(words[of], n[of])

    def own_pairs(self) -> Iterator[pa.RecordBatch]:
        """Near words within the region."""
        if self.held:
            words, n = self._own()
            for at in range(0, len(words), QUERY_WORDS):
                yield from self._near(words[at : at + QUERY_WORDS], n[at : at + QUERY_WORDS], at)

    def _own(self) -> tuple[np.ndarray, np.ndarray]:
        if self.search is None:
            self.held = [tuple(map(np.concatenate, zip(*self.held)))]
            self.search = WordSearch(self.held[0][0].astype(bytes))
        return self.held[0]

    def _near(self, words: np.ndarray, n: np.ndarray, own_from: int | None = None) -> Iterator[pa.RecordBatch]:
        own, own_n = self._own()
        for a, b in self.search.near(words.astype(bytes)):
            if own_from is not None:
                once = a + own_from < b
                a, b = a[once], b[once]
            sides = np.concatenate([words[a], own[b]]), np.concatenate([own[b], words[a]])
            texts = [pa.array([word.decode("latin-1") for word in side], pa.string()) for side in sides]
            near_n = pa.array(np.concatenate([own_n[b], n[a]]))
            yield pa.RecordBatch.from_arrays([*texts, near_n], ["word", "near", "near_n"])


def search_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, in both directions, of rows sorted by region and role."""
    number, region = None, Region()
    for batch in batches:
        numbers, roles = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        words, n = as_words(batch.column(2)), batch.column(3).to_numpy()
        cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(roles) != 0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(words)]):
            if begin == end:
                continue
            if numbers[begin] != number:
                yield from region.answer()
                yield from region.own_pairs()
                number, region = numbers[begin], Region()
            region.take(roles[begin], words[begin:end], n[begin:end])
            if region.waiting >= QUERY_WORDS:
                yield from region.answer()
    yield from region.answer()
    yield from region.own_pairs()


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that starts at each word.

    Every round doubles the steps taken. Forms are ever more frequent, so chains end.
    """
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    done = 0
    while True:
        now = spark.read.parquet(f"{folder}/{done}")
        if now.filter("moved").isEmpty():
            return now.select("word", "root")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/{done + 1}")
        done += 1


def group_spelling_variants(
    documents: DataFrame,
    text: str = "text",
    min_length: int = 7,
    min_count: int = 2,
    form_factor: int = 10,
) -> DataFrame:
    """Every word with its most frequent spelling variant.

    Words are stretches of a to z and of the letters U+00C0 to U+00FF, with A to Z in
    lower case, that have ``min_length`` letters and ``min_count`` occurrences in all
    texts. Two are near when inserting, deleting or replacing one letter turns one into
    the other. Returns ``word``; ``form``, its near word with most occurrences (the
    first in code-point order on a tie) if these are ``form_factor`` times its own or
    more, else null; ``root``, the end of the chain of forms, or the word itself; ``n``;
    ``n_near``, how many words are near; and ``form_n``. Null texts hold no words.
    Repeated rows count each time, other columns are ignored, and an empty table gives
    no rows.
    """
    if form_factor < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    spark = documents.sparkSession
    folder = new_work_folder(spark, "spelling-variants")
    count_words(documents, min_length, min_count, text).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    sent = send_to_regions(words, fit_regions(words))
    # An explicit number of partitions: few bytes here mean much work.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = (
        sent.repartition(parts, "region")
        .sortWithinPartitions("region", "role")
        .mapInArrow(search_regions, "word string, near string, near_n long")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"),
        )
    )
    frequent = -F.col("best.less") >= form_factor * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/variants")
    variants = spark.read.parquet(f"{folder}/variants")
    roots = last_forms(variants.filter("form IS NOT NULL"), f"{folder}/roots")
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
