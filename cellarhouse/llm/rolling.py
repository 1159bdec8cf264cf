"""Hashes of any slice of a text in constant time each, with numpy.

``prefix`` sums the text's bytes, each as a random 64-bit number times a power
of an odd base; a slice's hash is the difference of two sums, shifted back by
the inverse power. Two different slices share a hash with a chance of about
one in 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(way: str, count: int) -> np.ndarray:
    """The first ``count`` powers of the base ("up") or of its inverse ("down")."""
    if len(_POWERS[way]) < count:
        step = np.full(max(count, 1 << 17), _BASE if way == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        _POWERS[way] = np.multiply.accumulate(step)
    return _POWERS[way][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def prefix(raw: np.ndarray) -> np.ndarray:
    """Running sums that ``slices`` reads; one more than there are bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _powers("up", len(raw)), out=sums[1:])
    return sums


def slices(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices from ``starts`` to ``ends``."""
    return mix((sums[ends] - sums[starts]) * _powers("down", len(sums))[starts])
