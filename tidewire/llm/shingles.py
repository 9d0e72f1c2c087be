"""Sets of hashed word n-grams, computed for a whole batch of texts at once.

Words stand between ASCII white space, and A-Z count as a-z; both concern single
bytes of UTF-8, so the texts are read as bytes. A text with fewer words than an
n-gram has all its words as its one n-gram. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[65:91] = values[97:123]
    values[_BLANK] = 0
    return values


_VALUES = _byte_values()


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; `starts` are the first bytes of the texts."""
    letter = ~_BLANK[data]
    before = np.empty_like(letter)
    before[0], before[1:] = False, letter[:-1]
    before[starts[starts < len(data)]] = False
    first = np.flatnonzero(letter & ~before)
    if not len(first):
        return np.zeros(0, np.uint64), first
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    return mix(np.add.reduceat(_VALUES[data[first[0]:]] * powers[place], first - first[0])), first


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as sorted hashes; none for null or blank texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):  # half a megabyte of text at a time, whose arrays take some forty times that
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 500_000)) - 1)
        part, bounds = data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        words, first = word_hashes(part, bounds[:-1]) if len(part) else (np.zeros(0, np.uint64), np.zeros(0, int))
        rows = np.searchsorted(first, bounds)
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams = mix(grams + words[k:k + len(grams)]) * _STEP if len(grams) else grams
        for lo, hi in zip(rows[:-1], rows[1:]):
            if hi - lo >= n:
                yield np.unique(grams[lo:hi - n + 1])
            elif hi > lo:
                few = np.uint64([hi - lo])
                for word in words[lo:hi]:
                    few = mix(few + word) * _STEP
                yield few
            else:
                yield np.zeros(0, np.uint64)
        at = end
