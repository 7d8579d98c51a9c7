"""Hashed word shingles of whole texts, and signatures that two similar sets must share.

Words are runs of characters outside ``[\\x20\\x09-\\x0D]`` after A-Z are lower-cased; a
document's set holds its distinct n-word shingles, or its whole word sequence as one
element when it has fewer words, or nothing when it has no word.  Elements are 64-bit
hashes.  Everything here is numpy over a batch of texts, called inside Spark tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible multiply-and-shift step)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _power_table() -> dict[str, np.ndarray]:
    return {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``size`` of each."""
    table = _power_table()
    if len(table["up"]) < size:
        length = 1 << max(17, int(size).bit_length())
        for name, base in (("up", int(_MULTIPLIER)), ("down", pow(int(_MULTIPLIER), -1, 2**64))):
            factors = np.full(length, np.uint64(base))
            factors[0] = 1
            table[name] = np.multiply.accumulate(factors)
    return table["up"], table["down"]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(data) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; a null text has none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = hashes[: len(hashes) - width + 1].copy()
    for i in range(1, width):
        total = mix(total * _MULTIPLIER + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(total)


class SizeBands:
    """Size bands and hash-range counts for one similarity threshold, given in percent.

    A set can only reach the threshold with sets of its own or a neighbouring band.  The
    sets of a band and of the band below are cut into the same hash ranges: one more than
    the number of elements in which two linked sets can differ, plus ``spare`` ones, so a
    linked pair agrees on a range with elements unless more than ``spare`` are empty.  There are
    as many spare ranges as the smallest of these sets usually leaves empty, because a set with
    more of them needs far more names.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.highs = [0]

    def _grow(self) -> None:
        low = self.highs[-1] + 1
        self.highs.append(low * 100 // self.percent)

    def band(self, size: int) -> int:
        while self.highs[-1] < size:
            self._grow()
        return bisect_left(self.highs, size)

    def ranges(self, band: int) -> tuple[int, int]:
        """(number of ranges, spare ranges among them)."""
        while band >= len(self.highs):
            self._grow()
        least = 2 * self.highs[band] * (100 - self.percent) // (100 + self.percent) + 1
        spare, smallest = 0, self.highs[band] * (self.percent / 100) ** 2
        for _ in range(5 if least >= 12 else 0):
            empty = (least + spare) * exp(-smallest / (least + spare))
            spare = ceil(empty + 2 * sqrt(empty))
        return least + spare, spare


def _range_sums(ordered: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Non-empty hash ranges of a sorted set and an order-free hash of each one's elements."""
    owner = ((ordered >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return owner[starts], np.add.reduceat(mix(ordered * _MULTIPLIER), starts)


def signatures(elements: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, int]:
    """Keys of which two linked sets share at least one, and how many belong to the set's own band.

    The first keys name the ranges of the set's own band, the others those of the band above.
    A set with more empty ranges than are spare also cuts itself by a second hash: those
    ranges are named under each empty range, and the empty ones of that cut outright, so no
    link depends on a range having elements.
    """
    own = bands.band(len(elements))
    found, counts = [], []
    for band in (own, own + 1):
        parts, spare = bands.ranges(band)
        salt = np.uint64(band + 1) * _MULTIPLIER
        owner, sums = _range_sums(elements, parts)
        keys = [mix(sums + mix(owner + salt))]
        if parts - len(owner) > spare:
            every = np.arange(parts, dtype=np.uint64)
            owner2, sums2 = _range_sums(np.sort(mix(mix(elements) + np.uint64(77))), parts)
            inner = np.zeros(parts, dtype=np.uint64)
            inner[owner2] = sums2
            inner = mix(inner + mix(every + salt * np.uint64(3)))
            empty = mix(np.setdiff1d(every, owner) + salt * np.uint64(7))
            keys.append(mix(inner[None, :] + empty[:, None]).ravel())
        found += keys
        counts.append(sum(map(len, keys)))
    return np.concatenate(found), counts[0]


def is_linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted sets: 100 * intersection >= percent * union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
