"""Text quality by compression.

Two dictionaries hold sample text labelled good and bad. How much smaller a
text gets with the good one than with the bad one, per byte of text, is turned
into a probability by a logistic curve fitted on further labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.llm.compression import DictionarySizes, raw_dictionary
from payaudit.llm.samples import hash_share, labelled_sample, text_block

DICTIONARY_BYTES = 1 << 19
COMPRESSION_LEVEL = 6
#: Texts read for each label, and the characters taken of each. Half of them
#: fill the dictionary, the others fit the curve.
SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 8000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the curve from difference to score."""

    bad: bytes
    good: bytes
    intercept: float
    slope: float

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * differences, -500, 500)))


def size_difference(text: str | None, sizes_of: DictionarySizes) -> float:
    """Compressed size with the bad dictionary less that with the good one, per byte."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0
    bad, good = sizes_of(data)
    return (bad - good) / len(data)


def learn_quality(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    label_counts: dict[int, int] | None = None,
) -> QualityModel:
    """Fit the dictionaries and the curve on texts labelled 0 (bad) or 1 (good).

    Fitted on a bounded sample: about ``SAMPLE_TEXTS`` texts a label, of any
    length, of each a block of up to ``SAMPLE_CHARS`` characters from anywhere in it.
    The curve weighs both labels as the labelled rows have them, or by ``label_counts``
    where ``labelled`` is itself a sample. Rows with an empty or null text or a null
    label teach nothing; without rows of both labels every text gets the score of the
    only label seen, or 0.5.
    """
    usable = labelled.select(
        F.col(key).alias("key"),
        text_block(F.col(text), F.col(key), SAMPLE_CHARS).alias("text"),
        F.col(label).cast("int").alias("label"),
    ).filter((F.col("text") != "") & F.col("label").isin(0, 1))
    totals = label_counts or dict(usable.groupBy("label").count().collect())
    texts: dict[int, list[str]] = {0: [], 1: []}
    sample = labelled_sample(usable, "label", "key", SAMPLE_TEXTS)
    for row in sample.orderBy(hash_share(F.col("key"), seed=1), "text").collect():
        texts[row["label"]].append(row["text"])
    if not texts[0] or not texts[1]:
        only = (1.0 if texts[1] else 0.0) if texts[0] or texts[1] else 0.5
        return QualityModel(b"", b"", {0.0: -5.0, 0.5: 0.0, 1.0: 5.0}[only], 0.0)

    halves = {label: (of_label[::2], of_label[1::2] or of_label) for label, of_label in texts.items()}
    bad, good = (raw_dictionary(halves[label][0], DICTIONARY_BYTES) for label in (0, 1))
    sizes_of = DictionarySizes([bad, good], COMPRESSION_LEVEL)
    differences, labels, weights = [], [], []
    for label, (_, held) in halves.items():
        differences += [size_difference(value, sizes_of) for value in held]
        labels += [label] * len(held)
        weights += [totals[label] / len(held)] * len(held)
    return QualityModel(bad, good, *fit_logistic(*map(np.array, (differences, labels, weights))))


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression with a slight ridge."""
    scale = x.std() or 1.0
    design = np.column_stack([np.ones(len(x)), x / scale])
    weights = weights / weights.mean()
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        gradient = design.T @ (weights * (y - p)) - 0.1 * beta
        curvature = (design * (weights * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1] / scale)


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text", into: str = "score"
) -> DataFrame:
    """``documents`` with the probability (0 to 1) that each text is good.

    The whole text is compressed. A null text counts as empty, and an empty
    text gets the curve's value at no difference. An existing column named
    ``into`` is replaced; other columns and repeated rows pass through.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes_of = DictionarySizes([model.bad, model.good], COMPRESSION_LEVEL)
        for batch in batches:
            differences = np.array([size_difference(value, sizes_of) for value in batch], float)
            yield pd.Series(model.score(differences))

    return documents.withColumn(into, score(F.col(text)))
