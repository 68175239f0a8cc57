"""Hashes of words and word shingles, a whole text at a time.

Words are runs of characters other than space and tab to carriage return, with A-Z in lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13, 0xFE, 0xFF])
WINDOW_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit numbers."""
    return mix(np.arange(seed << 20, (seed << 20) + count, dtype=np.uint64) * _BASE) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    exponents = np.ones(WINDOW_BYTES, np.uint64)
    up, down = exponents.copy(), exponents.copy()
    up[1:], down[1:] = _BASE, _BASE_INVERSE
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE_CODES = multipliers(256, 3)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order."""
    return hashed_words(text.encode("utf-8", "replace").lower())[0]


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of lower-cased UTF-8 text.

    The bytes FE and FF, which UTF-8 never uses, separate words too. Texts are hashed window by
    window, and the parts of a word that goes on in the next window are put together.
    """
    parts = [_window_words(data, start) for start in range(0, len(data), WINDOW_BYTES)]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums, firsts, ends = (np.concatenate(column) for column in zip(*parts))
    if not len(sums):
        return sums, firsts
    begins = np.concatenate(([True], firsts[1:] != ends[:-1]))
    words = np.flatnonzero(begins)
    later = np.flatnonzero(~begins)
    before = firsts[later] - firsts[words[np.searchsorted(words, later) - 1]]
    sums[later] *= np.array([pow(int(_BASE), int(n), 1 << 64) for n in before], np.uint64)
    return mix(np.add.reduceat(sums, words)), firsts[words]


def _window_words(data: bytes, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of byte codes, first byte and end of each word or part of a word in a window."""
    window = np.frombuffer(data, np.uint8, min(WINDOW_BYTES, len(data) - start), start)
    up, down = _powers()
    space = np.concatenate(([True], _IS_SPACE[window], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_CODES[window] * up[: len(window)], dtype=np.uint64)))
    return (sums[ends] - sums[starts]) * down[starts], starts + start, ends + start


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    place = multipliers(words, 7)
    runs = len(hashes) - size + 1
    total = np.full(runs, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + runs] * place[i]
    return np.unique(mix(total))
