"""Word shingles of a text as sets of 64-bit hashes, and circulant MinHash signatures over them.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased.  A text's set holds its distinct shingles of `width` words; a
shorter text forms one shingle of all its words, and a text without words has
an empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Shingle hashes are signed in blocks of this many, so a long text needs no more memory than a short one.
_BLOCK = 256


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers (xor-shifts and odd multipliers are all invertible)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX1
    x ^= x >> np.uint64(27)
    x *= _MIX2
    x ^= x >> np.uint64(31)
    return x


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each `width` consecutive words, given the words' hashes."""
    n = max(0, len(words) - width + 1)
    combined = np.zeros(n, np.uint64)
    for i in range(width):
        combined = _permute(combined + words[i : i + n] + _GOLDEN)
    return combined


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of `text`."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(gram_hashes(word_hashes(words), min(width, len(words))))


def circulant_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """`length` MinHash values of a non-empty set from two permutations.

    The first permutation scatters the shingles over the 64-bit circle.  The
    second, shifted round that circle by 0, 1, 2, ... places, gives one
    MinHash value per shift, so no further hash functions are needed.
    """
    scattered = _permute(shingles + _GOLDEN)
    shifts = np.arange(length, dtype=np.uint64)[:, None]
    lowest = np.full(length, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(scattered), _BLOCK):
        np.minimum(lowest, _permute(scattered[None, at : at + _BLOCK] - shifts).min(axis=1), out=lowest)
    return lowest


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive signature values, different between bands."""
    rows = signature.reshape(bands, -1)
    key = np.arange(1, bands + 1, dtype=np.uint64) * _GOLDEN
    for i in range(rows.shape[1]):
        key = _permute(key + rows[:, i])
    return key.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least `percent` hundredths of their union, in whole numbers."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
