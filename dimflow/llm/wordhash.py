"""Hashes of words and of word shingles, as whole arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

words_of = re.compile(r"[^\W_]+").findall

#: Word hashes remembered between texts in one process.
MEMO = 500_000

#: An odd multiplier that spreads a shingle's words over 64 bits.
SPREAD = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > MEMO:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_hashes = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word (letters and digits, in lower case)."""
    words = words_of((text or "").lower())
    return np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(SPREAD)
    return h ^ (h >> np.uint64(29))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; none for shorter texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(SPREAD) + words[i:i + n]
    return mixed(total)
