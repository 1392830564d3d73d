"""Word hashing shared by the text operators, vectorised inside a task.

A word is a maximal run of characters other than the six ASCII white-space
characters, so ``bytes.split()`` on the UTF-8 text finds exactly the words.
Each distinct word is hashed once per worker and looked up afterwards; word
windows (shingles) are combined from the word hashes with numpy.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

CACHE_WORDS = 500_000
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """``bytes`` word -> 64-bit hash; emptied when it outgrows its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def worker_cache(make: type, *settings):
    """What this worker process has learned for one operator; it outlives a task.

    A worker serves many operators in turn, so the next one's cache replaces it.
    """
    return make(*settings)


def worker_hashes() -> WordHashes:
    return worker_cache(WordHashes)


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words, in text order.

    A weighted sum of the word hashes with a different odd factor per place,
    finalised; runs that differ in a word or in order differ but by chance.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, width, np.uint64)
    factor = 0x9E3779B97F4A7C15
    for k in range(width):
        out += hashes[k:k + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % 2**64
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle of all its words."""
    if len(hashes) == 0:
        return hashes
    return np.unique(windows(hashes, min(width, len(hashes))))
