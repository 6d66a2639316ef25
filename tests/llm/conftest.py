"""Inputs shared by the tests of training-data operators."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = {
    "xa": ["ba", "lo", "mi", "ter", "nu", "sha"],
    "xb": ["gry", "wek", "zolt", "pfi", "dru", "ekk"],
}


def prose(language: str, words: int, seed: int) -> str:
    """Text in an invented language, made up for the tests."""
    rng = random.Random(f"{language}-{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
