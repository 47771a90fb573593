"""Hashes of words and word windows, computed for many texts at once.

Words are runs of bytes other than ASCII white space.  A word's hash is a
polynomial over its bytes, read off running sums, so no word is ever cut out of
the text; windows of words are hashed in the same way from the words' hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from climark.llm.columns import utf8

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to n."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        _powers, _inverses = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, b)))) for b in (BASE, INVERSE))
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span [first, last) of the values, wherever it lies."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)])))
    return mix((sums[last] - sums[first]) * inverses[first])


def word_hashes(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and where each text's words start (one more entry than texts).

    With ``fold``, A-Z count as a-z.
    """
    data, starts = utf8(texts)
    inside = ~BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = span_hashes((FOLDED_VALUES if fold else BYTE_VALUES)[data], first, last)
    return hashes, np.searchsorted(first, starts)


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words within a text, and the position of its first word."""
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    first = np.repeat(starts[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return span_hashes(words, first, first + size), first
