"""Exact convolutions of whole numbers modulo a prime, for many rows at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# 15 * 2**27 + 1: products of two residues fit 64 bits, and rows may be as long as 2**27.
PRIME = 2_013_265_921
_P = np.uint64(PRIME)
_GENERATOR = 31


@lru_cache(maxsize=64)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(_GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(powers):
        step = np.uint64(pow(root, done, PRIME))
        powers[done : 2 * done] = powers[:done] * step % _P
        done *= 2
    return powers


def _forward(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    size = rows.shape[1]
    while size > 1:
        pairs = rows.reshape(-1, 2, size // 2)
        one, other = pairs[:, 0].copy(), pairs[:, 1]
        pairs[:, 0], pairs[:, 1] = (one + other) % _P, (one + _P - other) * _twiddles(size, False) % _P
        size //= 2
    return rows


def _backward(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_forward`."""
    size = 2
    while size <= rows.shape[1]:
        pairs = rows.reshape(-1, 2, size // 2)
        one, other = pairs[:, 0].copy(), pairs[:, 1] * _twiddles(size, True) % _P
        pairs[:, 0], pairs[:, 1] = (one + other) % _P, (one + _P - other) % _P
        size *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % _P


def squared_distances(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of each block and its window at every shift.

    Row ``i`` of the result compares ``blocks[i]`` with ``windows[i]`` from shift 0 to the last one
    at which the block still lies in the window. Equal stretches give 0. The width of the blocks
    must be a power of two, and windows at most twice as wide.
    """
    count, width = blocks.shape
    shifts = windows.shape[1] - width + 1
    blocks, windows = blocks.astype(np.uint64) % _P, windows.astype(np.uint64) % _P
    one, other = (np.zeros((count, 2 * width), np.uint64) for _ in range(2))
    one[:, :width] = blocks[:, ::-1]
    other[:, : windows.shape[1]] = windows
    product = _backward(_forward(one) * _forward(other) % _P)[:, width - 1 : width - 1 + shifts]
    squares = np.zeros((count, windows.shape[1] + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1, keepdims=True)
    return (own + squares[:, width:] - squares[:, :shifts] + 2 * (_P - product)) % _P
