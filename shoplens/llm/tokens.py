"""Vectorised word hashing for Python tasks.

A text is handled as its UTF-8 bytes. Every word gets a 64-bit hash computed from a polynomial
prefix sum over the bytes, so the cost is a few array operations per text and no Python loop
over words. Equal words have equal hashes; different words of one corpus collide with a chance
of about n^2 / 2^65."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_CHUNK = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII that is neither letter nor digit; bytes of other characters are letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(_BASE, _CHUNK + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes that are not separators."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span ``[start, end)``. Spans are sorted and disjoint."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _CHUNK, side="right")))
        if ends[first] - low > _CHUNK:  # one word longer than a chunk: fold its pieces
            value = np.uint64(0)
            for at in range(int(low), int(ends[first]), _CHUNK):
                piece = data[at:min(at + _CHUNK, int(ends[first]))].astype(np.uint64) + np.uint64(1)
                value = mix(np.array([value + (piece * _POWERS[:len(piece)]).sum()],
                                     dtype=np.uint64))[0]
            out[first] = value
        else:
            part = data[low:ends[last - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            out[first:last] = mix((sums[b] - sums[a]) * _INVERSES[a])
        first = last
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; a shorter text is one window."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + len(total)]
    return mix(total + np.uint64(size))


def polynomial_names(data: np.ndarray, length: int) -> np.ndarray:
    """One hash for each string of ``length`` bytes in ``data`` (at most a chunk), by start."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _INVERSES[:len(data) - length + 1])
