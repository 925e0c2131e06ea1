"""Hashes of all fixed-length byte strings of many texts, gathered around anchors.

Every window of ``WINDOW`` bytes has one anchor: the place inside it whose
``GRAM`` bytes have the smallest hash.  Equal windows have their anchor at
the same place, and neighbouring windows mostly share one, so a few anchors
stand for all windows of a text.
"""

from __future__ import annotations

import functools

import numpy as np

WINDOW, GRAM = 400, 64

BASE = 0x9E3779B97F4A7C15 | 1


@functools.lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(n, np.uint64(base))
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


@functools.cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


class Hashes:
    """Hashes of any slice of a buffer, from one pass over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, (len(data) + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * powers[:len(data)], out=self.sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from start to end, for arrays of both."""
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def runs(self, length: int) -> np.ndarray:
        """Hashes of the ``length`` bytes from every position on."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread what differs in some bits over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor, for texts that end at ``ends`` in one buffer.

    Gives for each run its text's number, the first and the last start of a
    window, the anchor's place, the hash there, and the hash of all that its
    windows cover.
    """
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = Hashes(data)
    gram = hashes.runs(GRAM)
    bits = np.uint64(len(data).bit_length())
    least = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)
    span, width = WINDOW - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    begins = np.concatenate(([0], ends[:-1]))
    long = np.flatnonzero(ends - begins >= WINDOW)
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    change[begins[long]] = True
    change[ends[long] - WINDOW + 1] = True  # windows after this one reach into the next text
    first = np.flatnonzero(change[:-1])
    last = np.append(first[1:], len(anchor)) - 1
    text = np.searchsorted(ends, first, side="right")
    inside = last + WINDOW <= ends[text]
    first, last, text = first[inside], last[inside], text[inside]
    return text, first, last, anchor[first], gram[anchor[first]], hashes.slices(first, last + WINDOW)
