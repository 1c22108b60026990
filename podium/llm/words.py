"""Words of many texts at once, and hashes of runs of them, in numpy arrays."""

from __future__ import annotations

import numpy as np

from podium.llm.shingles import mix

_random = np.random.default_rng(20260109)
#: A random number for each byte, and the same with A-Z counting as a-z.
EXACT_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CODES = EXACT_CODES.copy()
LOWER_CODES[65:91] = EXACT_CODES[97:123]
BASE = int(_random.integers(1 << 62, 1 << 63)) | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {x: np.ones(1, np.uint64) for x in (BASE, INVERSE)}


def bytes_in(characters: str) -> np.ndarray:
    """For each byte, whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def _power(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a base, kept for the next call."""
    if len(_powers[base]) < count:
        steps = np.full(count + count // 4, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


class RunHashes:
    """Hashes of any runs of values, which depend on nothing but these values and their order."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        own = (self.sums[ends] - self.sums[begins]) * _power(INVERSE, len(self.sums))[begins]
        return mix(own + (ends - begins).astype(np.uint64))


def find_words(raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, first byte and end of every word: the longest runs of bytes that separate nothing.

    ``raw`` holds all texts joined, ``bounds`` their n + 1 boundaries; no word
    runs on into the next text.
    """
    inside = ~separators[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    starts = np.flatnonzero(starts)
    return np.searchsorted(bounds, starts, side="right") - 1, starts, np.flatnonzero(ends) + 1
