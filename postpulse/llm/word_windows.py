"""Hashes of words and of all windows of consecutive words in a text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

EVEN, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows taken together."""
    mixed = first * EVEN + (second ^ (second >> np.uint64(29))) * ODD
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from every place on; empty if the text is shorter.

    A window's hash comes from those of its two halves, which overlap for odd sizes.
    """
    if len(words) < size:
        return words[:0]
    if size == 1:
        return words
    half = -(-size // 2)
    halves = window_hashes(words, half)
    return joined(halves[: len(words) - size + 1], halves[size - half :])


def sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (``np.minimum`` or ``np.maximum``) over every ``size`` neighbouring values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[: len(values) - step], values[step:])
        span += step
    return values
