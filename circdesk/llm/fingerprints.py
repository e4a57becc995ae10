"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the longest one seen
before plus one more part of a word. Texts that would help to compress each other
share phrases, so the minimum hashes of the phrase set estimate that likeness.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Words are taken in parts of up to four letters, each with the spaces and marks after it.
PART = re.compile(r"\w{1,4}\W*|\W+")
#: Minimum hashes in a fingerprint, of 16 bits (four hexadecimal digits) each.
HASHES = 64
_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)
#: Characters are hashed in stretches of this length, so powers of the base are computed once.
STRETCH = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, upto: int) -> np.ndarray:
    """Powers of an odd number from 0 to ``upto``, modulo 2 to the 64."""
    factors = np.full(upto + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE, STRETCH), _powers(pow(_BASE, -1, 2**64), STRETCH)


def phrase_ends(text: str) -> np.ndarray:
    """Where each phrase of the text ends; the last may repeat an earlier one."""
    parts = PART.findall(text)
    seen: set[str] = set()
    last, phrase = [], ""
    for number, part in enumerate(parts):
        phrase += part
        if phrase not in seen:
            seen.add(phrase)
            last.append(number)
            phrase = ""
    if phrase:
        last.append(len(parts) - 1)
    return np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[last]


def phrase_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of each phrase. It depends on the phrase alone, not on where it stands."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    ends = phrase_ends(text)
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty(len(ends), np.uint64)
    first = 0
    while first < len(ends):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + STRETCH, "right")))
        part = chars[origin : ends[last - 1]]
        powers = _POWERS if len(part) <= STRETCH else _powers(_BASE, len(part))
        inverses = _INVERSES if len(part) <= STRETCH else np.array([1], np.uint64)  # such a phrase starts at its origin
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers[: len(part)])])
        lo, hi = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[hi] - sums[lo]) * inverses[lo]
        first = last
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return (out >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text as hexadecimal text. Null and empty texts share one of their own."""
    if not text:
        return "0" * (4 * HASHES)
    hashes = phrase_hashes(text)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(hashes), 4096):
        some = hashes[i : i + 4096]
        np.minimum(least, (_FACTORS[:, None] * some + _SHIFTS[:, None]).min(axis=1), out=least)
    # the low bits: minima are small numbers, so their high bits say little
    return (least & np.uint32(0xFFFF)).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def lz_fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of :func:`fingerprint`."""
    for texts in batches:
        yield texts.map(fingerprint, na_action=None)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal minimum hashes of two fingerprints, from 0 to 1."""
    if not len(left):
        return pd.Series([], dtype=float)
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint16).reshape(len(x), HASHES) for x in (left, right))
    return pd.Series((a == b).mean(axis=1))
