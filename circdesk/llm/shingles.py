"""Hashed word n-grams of texts."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
#: Hashed words are forgotten beyond this number, which bounds the memory of a worker.
CACHED_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_HASHES = _WordHashes()


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the runs of ``words`` words.

    Words lie between white space. A text of fewer words is one shingle; a text
    without words has none.
    """
    if len(_HASHES) > CACHED_WORDS:
        _HASHES.clear()
    found = (text or "").split()
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    length = min(words, len(hashes))
    if not length:
        return hashes
    runs = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + len(runs)]
    return np.unique(runs ^ (runs >> np.uint64(32)))
