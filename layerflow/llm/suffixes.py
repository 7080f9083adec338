"""Suffix order by two-stage sorting, and the equal substrings it brings together."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, most significant first; zeros follow the end."""
    value = text.astype(np.uint64)
    for width in (1, 2, 4):
        later = np.zeros_like(value)
        later[:-width] = value[width:]
        value = (value << np.uint64(8 * width)) | later
    return value


def is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix comes before the one that starts a byte later; the last one does not."""
    following = np.zeros(len(text), np.int16)
    following[:-1] = text[1:]
    following[-1] = -1
    step = np.sign(following - text)
    decided = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``depth`` bytes at least.

    Only suffixes smaller than their successors are sorted directly. The buckets of first bytes are
    then scanned in order: each suffix puts its predecessor, where that is the larger of the two, at
    the end of the front part of the predecessor's bucket.
    """
    smaller, words = is_smaller(text), words_at(text)
    direct = np.flatnonzero(smaller)
    reach = range(0, depth, 8)
    padded = np.concatenate([words, np.zeros(depth + 8, np.uint64)])
    direct = direct[np.lexsort([padded[direct + i] for i in reversed(reach)])]
    borders = np.searchsorted(text[direct], np.arange(257))
    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def scan(found: np.ndarray, first: int) -> np.ndarray:
        """Places the predecessors of sorted suffixes; returns those that belong to the same bucket."""
        order.append(found)
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        firsts = text[before]
        by_bucket = np.argsort(firsts, kind="stable")
        before, firsts = before[by_bucket], firsts[by_bucket]
        cuts = np.flatnonzero(np.diff(firsts)) + 1
        own = found[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if text[part[0]] == first:
                own = part
            else:
                fronts[text[part[0]]].append(part)
        return own

    fronts[text[-1]].append(np.array([len(text) - 1]))
    for first in range(256):
        found = np.concatenate(fronts[first]) if fronts[first] else direct[:0]
        while len(found):
            found = scan(found, first)
        if borders[first] < borders[first + 1]:
            scan(direct[borders[first] : borders[first + 1]], first)
    return np.concatenate(order)


def equal_groups(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The marked ``starts`` in suffix order, and whether each differs from the one before it.

    Neighbours are equal if their common prefix is ``length`` bytes (eight or more) at least. Every
    start must have that many bytes after it.
    """
    order = suffix_order(text, length)
    order = order[starts[order]]
    words = words_at(text)
    new = np.ones(len(order), bool)
    new[1:] = False
    for i in [*range(0, length - 8, 8), length - 8]:
        part = words[order + i]
        new[1:] |= part[1:] != part[:-1]
    return order, new
