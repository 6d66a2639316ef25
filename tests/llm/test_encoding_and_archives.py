"""Round trips: tokenizers, packing, WARC archives and licence digests."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
from sentencepiece import SentencePieceProcessor

from payaudit.llm import pieces
from payaudit.llm.pieces import  load_piece_model
from tests.llm.conftest import prose

ALPHABET = "aaaeeiinnoorsstth  \n\tABC.,;-éüß中文字😀▁0123\r\x00"


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 60))) for _ in range(500)]
    return [None, "", " ", "   x  ", "a" * 300, " " * 50, "internationalization", "<|endoftext|> x", prose("xa", 5000, 1), *texts]


def test_words_of_all_lengths_are_encoded_together(tokenizers, monkeypatch):
    path = f"{tokenizers}/piece_bpe_32k.model"
    passes, viterbi = [], pieces.viterbi
    monkeypatch.setattr(pieces, "viterbi", lambda words, borders: passes.append(len(words)) or viterbi(words, borders))
    # So few remembered pairs push each other out all the time.
    monkeypatch.setattr(pieces, "PAIR_BITS", 3)
    texts = [text or "" for text in odd_texts()]
    found = [ids.tolist() for ids in pieces.PieceEncoder(load_piece_model(path))(texts)]
    assert found == SentencePieceProcessor(model_file=path).encode(texts)
    assert len(passes) == 1


def wrapped(text: str, width: int) -> str:
    return "\n\n".join(textwrap.fill(part, width, break_on_hyphens=False) for part in re.split(r"\n\s*\n", text))
