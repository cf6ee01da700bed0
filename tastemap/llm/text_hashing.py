"""Vectorised 64-bit hashes of words and byte ranges, shared by the duplicate finders.

All hashes are polynomial prefix sums modulo 2**64 over random per-byte values,
so the hash of any byte range costs two lookups and one multiplication.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64, grown on demand."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 1 << 20)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverse_powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class RangeHasher:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=self._prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the window of `width` bytes at every position that has one."""
        spans = self._prefix[width:] - self._prefix[:-width]
        return mix(spans * self._inverse[: len(spans)])


def shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: sorted hashes, and where each text's set begins.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with
    fewer than `width` words has its whole word sequence as its only shingle; one
    without words has none.  The second array has one more entry than there are texts.
    """
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    data = np.frombuffer(b" ".join(t.lower() for t in texts) + b" ", np.uint8) if texts else np.zeros(0, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    words = RangeHasher(data)(starts, ends)
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    sets, begins = [], np.zeros(len(texts) + 1, np.int64)
    joined = np.zeros(0, np.uint64)
    if len(words) >= width:
        joined = words[: len(words) - width + 1].copy()
        for k in range(1, width):
            joined = mix(joined + np.uint64(k)) + words[k : len(words) - width + 1 + k]
        joined = mix(joined)
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if b - a >= width:
            found = np.unique(joined[a : b - width + 1])
        elif b > a:
            short = words[a : a + 1]
            for k in range(a + 1, b):
                short = mix(short + np.uint64(k - a)) + words[k : k + 1]
            found = mix(short ^ np.uint64(b - a))
        else:
            found = joined[:0]
        sets.append(found)
        begins[i + 1] = begins[i] + len(found)
    return (np.concatenate(sets) if sets else joined[:0]), begins
