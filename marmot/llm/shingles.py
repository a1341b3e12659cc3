"""Words, word shingles and MinHash signatures of one text, with NumPy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
These helpers work on the UTF-8 bytes of one text inside a task; Spark decides
which texts a task gets.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Odd multipliers of the polynomial over word codes and of the final mixing.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 8192


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, in order; none for a missing text."""
    return (text or b"").translate(ASCII_LOWER).split()


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * MIX
    return codes ^ (codes >> np.uint64(32))


def shingle_codes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit code for each run of `size` words, in order of position.

    Fewer words make a single code for the whole sequence; no words make none.
    """
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    joined = codes[:last].copy()
    for k in range(1, size):
        joined = joined * STEP + codes[k : k + last]
    return mix(joined + np.uint64(size))


class MinHasher:
    """MinHash signatures of `bands * rows` 32-bit values, and their band keys."""

    def __init__(self, bands: int, rows: int, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = draw.integers(0, 2**32, (bands * rows, 1), np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 2**32, (bands * rows, 1), np.uint32)

    def signature(self, codes: np.ndarray) -> np.ndarray:
        """The smallest value of each hash function over a text's shingle codes."""
        high = (codes >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for at in range(0, len(high), CHUNK):
            hashed = high[at : at + CHUNK] * self.factors + self.shifts
            np.minimum(lowest, hashed.min(axis=1), out=lowest)
        return lowest

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key a band; texts that agree in a whole band share its key."""
        parts = signature.reshape(self.bands, self.rows).astype(np.uint64)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            keys = keys * STEP + parts[:, k]
        return mix(keys).view(np.int64)
