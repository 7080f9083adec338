"""Hashes of words and of word shingles, computed for a whole text at once."""

from __future__ import annotations

import functools
import re

import numpy as np

_RANDOM = np.random.default_rng(20240229)
#: White space is 0x20 and 0x09 to 0x0D; A-Z hash as a-z.
_IS_WORD = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)], np.int8)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_EXACT_BYTE = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_POWER = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Longer texts are hashed piece by piece, which bounds the memory.
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from the power of 0 on."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _word_hashes(data: bytes) -> np.ndarray:
    """Polynomial hashes: differences of one running sum, divided by the power at the word's start."""
    codes = np.frombuffer(data, np.uint8)
    is_word = np.zeros(len(codes) + 2, np.int8)
    is_word[1:-1] = _IS_WORD[codes]
    edges = np.flatnonzero(is_word[1:] != is_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    count = 1 << max(12, len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * _powers(_POWER, count)[: len(codes)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_POWER, -1, 1 << 64), count)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def string_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of every string of ``size`` bytes in ``data``, which has that many at least."""
    count = 1 << max(12, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_BYTE[np.frombuffer(data, np.uint8)] * _powers(_POWER, count)[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(pow(_POWER, -1, 1 << 64), count)[: len(sums) - size])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, in order; words are what ASCII white space separates."""
    data = text.encode()
    parts, start = [], 0
    while len(data) - start > PIECE:
        space = _SPACE.search(data, start + PIECE)
        end = space.start() if space else len(data)
        parts.append(_word_hashes(data[start:end]))
        start = end
    return np.concatenate([*parts, _word_hashes(data[start:])])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of all words as one run if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i, factor in enumerate(_powers(_POWER, 1 << 12)[1 : size + 1]):
        total += words[i : i + len(total)] * factor
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in ascending order."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes
