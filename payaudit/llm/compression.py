"""Compressed sizes of a text under several zstandard dictionaries.

A dictionary of raw text makes similar text compress better, so the sizes tell
which dictionary a text resembles most. Texts are compressed in blocks, each
with the fresh dictionary: otherwise a long text would mostly refer to itself.
"""

from __future__ import annotations

from collections.abc import Iterable

import zstandard

BLOCK_BYTES = 4096


def raw_dictionary(texts: Iterable[str], max_bytes: int) -> bytes:
    """The texts joined by newlines until ``max_bytes`` are reached."""
    parts, size = [], 0
    for text in texts:
        part = text.encode("utf-8", "replace")
        parts.append(part)
        size += len(part) + 1
        if size >= max_bytes:
            break
    return b"\n".join(parts)[:max_bytes]


class DictionarySizes:
    """Sizes of texts when compressed with each of the given dictionaries."""

    def __init__(self, dictionaries: list[bytes], level: int):
        self._coders = []
        for content in dictionaries:
            # zstandard takes no raw-content dictionary of under 8 bytes.
            known = zstandard.ZstdCompressionDict(
                content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            known.precompute_compress(level=level)
            self._coders.append(
                zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False)
            )

    def __call__(self, text: bytes) -> list[int]:
        blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        return [sum(len(coder.compress(block)) for block in blocks) for coder in self._coders]
