"""Words of texts as 64-bit hashes, for the Arrow functions that run inside tasks.

A word is a run of characters other than ASCII white space; A-Z count as a-z.  Both rules act
on single bytes of UTF-8, so ``bytes.lower`` and ``bytes.split`` apply them exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CACHED_WORDS = 400_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: str) -> Column:
    """The text as bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def ascii_lower(value: Column) -> Column:
    """A-Z as a-z; other capitals stay.  Most values are plain ASCII, where ``lower`` does the same faster."""
    letters = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.length(value) == F.octet_length(value), F.lower(value)).otherwise(letters)


class WordHashes(dict):
    """Hashes of the words met so far; emptied when full, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    value = np.zeros(count, np.uint64)
    for k in range(length):
        value = value * GOLDEN + words[k : k + count]
    return mix(value)
