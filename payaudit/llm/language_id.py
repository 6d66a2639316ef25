"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with every
dictionary; the language whose dictionary gives the smallest result is
predicted. When the runner-up comes too close, the prediction is marked as
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.llm.compression import DictionarySizes, raw_dictionary
from payaudit.llm.samples import hash_share, labelled_sample, text_block

UNDETERMINED = "und"
DICTIONARY_BYTES = 1 << 18
COMPRESSION_LEVEL = 6
#: All dictionaries together hold this much at most; many languages get smaller ones.
ALL_DICTIONARIES_BYTES = 1 << 26
#: Texts read for each language's dictionary, and the characters taken of each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 8000
#: The runner-up's size must exceed the smallest by this share.
MIN_MARGIN = 0.005


def learn_language_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> dict[str, bytes]:
    """A dictionary of lower-cased sample text for each value of ``lang``.

    Fitted on a bounded sample: about ``SAMPLE_TEXTS`` texts a language, of each
    a block of up to ``SAMPLE_CHARS`` characters from anywhere in the text, cut at
    ``DICTIONARY_BYTES``. Rows with an empty or null text or language teach
    nothing; an empty table gives no dictionaries.
    """
    languages = labelled.select(lang).dropna().distinct().count()
    size = min(DICTIONARY_BYTES, ALL_DICTIONARIES_BYTES // max(1, languages))
    usable = labelled.select(
        F.col(key).alias("key"), text_block(F.col(text), F.col(key), SAMPLE_CHARS).alias("text"), F.col(lang).alias("lang")
    ).filter(F.col("text") != "")
    # Joined on the workers, so that only a dictionary's worth of each language reaches the driver.
    texts = F.sort_array(F.collect_list(F.struct(hash_share(F.col("key"), seed=1).alias("order"), "text")))
    joined = F.substring(F.array_join(F.transform(texts, lambda x: x["text"]), "\n"), 1, size)
    found = labelled_sample(usable, "lang", "key", SAMPLE_TEXTS).groupBy("lang").agg(joined.alias("text")).collect()
    return {row["lang"]: raw_dictionary([row["text"].lower()], size) for row in sorted(found)}


def identify_language(
    documents: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    into: str = "language",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """``documents`` with a struct column ``into`` of lang, score and accepted.

    ``lang`` is the language whose dictionary compresses the whole text best,
    the first by name on a tie. ``score`` (0 to 1) weighs the languages by
    their sizes in bytes. ``accepted`` is false when the runner-up's size is
    within ``min_margin`` of the best. A text that is null, empty or without
    any letter, and every text when no language is known, gets ``und``, score 0
    and is not accepted. An existing column named ``into`` is replaced; other
    columns and repeated rows pass through.
    """
    languages = list(dictionaries)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sizes_of = DictionarySizes(list(dictionaries.values()), COMPRESSION_LEVEL)
        for batch in batches:
            rows = [judge(value, sizes_of, languages, min_margin) for value in batch]
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return documents.withColumn(into, predict(F.col(text)))


def judge(
    text: str | None, sizes_of: DictionarySizes, languages: list[str], min_margin: float
) -> tuple[str, float, bool]:
    """Language, score and acceptance of one text."""
    if not languages or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    sizes = sizes_of(text.lower().encode("utf-8", "replace"))
    best = min(sizes)
    ranked = sorted(sizes)
    clear = len(ranked) == 1 or ranked[1] - best > min_margin * best
    return languages[sizes.index(best)], 1 / sum(exp(best - size) for size in sizes), clear
