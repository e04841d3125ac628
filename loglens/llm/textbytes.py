"""Hashes of words and word shingles, computed on the UTF-8 bytes of a text.

All functions work on one text at a time with numpy, so they suit the inside
of an Arrow-batched task.  Letters A-Z are lower-cased; other bytes stay.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)

#: Bytes that separate words: the space and the control characters 9 to 13.
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
#: As WHITE, and every other ASCII character that is no letter or digit.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], U64) + U64(1)
_powers = np.ones(1, U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    while len(_powers) < n:
        step = U64(pow(int(_BASE), len(_powers), 1 << 64))
        _powers = np.concatenate([_powers, _powers * step])
    return _powers


def word_spans(data: np.ndarray, split: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a ``uint8`` array."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = split[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    return edge[::2], edge[1::2]


def word_hashes(data: np.ndarray, split: np.ndarray = WHITE, spans: tuple | None = None) -> np.ndarray:
    """One 64-bit hash per word, in order; ``spans`` if they are known already."""
    start, end = spans or word_spans(data, split)
    if not len(start):
        return np.empty(0, U64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    letters = _LOWER[data[~split[data]]]
    return mix(np.add.reduceat(letters * powers(int(size.max()))[place], first) + size.astype(U64))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words; of the whole sequence if it is shorter."""
    n = min(n, len(words))
    if not n:
        return np.empty(0, U64)
    h = np.full(len(words) - n + 1, n, U64)
    for i in range(n):
        h = h * _BASE + words[i:len(words) - n + 1 + i]
    return mix(h)


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)
