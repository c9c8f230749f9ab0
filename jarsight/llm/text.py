"""Words, hashes and shingles of UTF-8 texts, for use inside tasks.

A word is a longest run of bytes other than ASCII white space (space and
``\\t\\n\\v\\f\\r``), which is what ``bytes.split`` returns. Words are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)
GROUP_BYTES = 4_000_000


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null is empty."""
    return [b"" if text is None else text for text in column.cast(pa.binary()).to_pylist()]


def text_groups(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts that together hold at most ``limit`` bytes, or one longer text."""
    start = 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) <= limit:
            size += len(texts[end])
            end += 1
        yield slice(start, end)
        start = end


def hashed(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per window of ``length`` consecutive word hashes; none if there are fewer words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.full(count, length, np.uint64)
    for offset in range(length):
        mixed = (mixed ^ words[offset : offset + count]) * MIX
        mixed ^= mixed >> SHIFT
    return mixed


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Hashes of every ``length``-word shingle, repeats included.

    A shorter text is one shingle as a whole; a text without words has none.
    ASCII letters are lower-cased.
    """
    words = hashed(text.lower().split())
    return window_hashes(words, min(length, len(words))) if len(words) else words
