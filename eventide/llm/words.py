"""Word positions of many texts at once, over one byte buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are joined into buffers of about this many bytes, to bound the arrays made from them.
BUFFER_BYTES = 2_000_000

P1, P2, P3, P4, P5 = (np.uint64(x) for x in (  # the five XXH64 constants
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def buffers(texts: list[str | None], lower: bool = True) -> Iterator[list[bytes]]:
    """Texts in order, words one space apart and A-Z lower-cased if asked, in lists of bounded size."""
    part, size = [], 0
    for text in texts:
        data = (text or "").encode()
        words = b" ".join((data.lower() if lower else data).split())
        if part and size + len(words) > BUFFER_BYTES:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(buffer, start, end, text number) of every run of ``n`` words.

    A text of fewer words gives its whole sequence, an empty text nothing.
    """
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    end = np.flatnonzero((data == 32) | (data == 10))
    start = np.concatenate(([0], end[:-1] + 1))
    closes = data[end] == 10
    last_of = np.flatnonzero(closes)
    text = np.cumsum(closes) - closes
    last = last_of[text]
    first = np.concatenate(([0], last_of[:-1] + 1))[text]
    at = np.arange(len(end))
    take = ((at + n - 1 <= last) | (at == first)) & (end[first] > start[first])
    return data, start[take], end[np.minimum(at + n - 1, last)][take], text[take]


def _rotl(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many slices of one buffer, all slices advancing together."""
    raw = data.tobytes() + bytes(16)
    lanes = np.empty(len(data) + 1, np.uint64)  # the eight bytes from each position on
    for shift in range(8):
        part = lanes[shift::8]
        part[:] = np.frombuffer(raw, "<u8", len(part), shift) if len(part) else 0
    size = end - start
    value = np.full(len(size), np.uint64(seed) + P5, np.uint64)
    at = start.copy()
    long = np.flatnonzero(size >= 32)
    if len(long):
        long = long[np.argsort(-size[long], kind="stable")]
        stripes = size[long] // 32
        with np.errstate(over="ignore"):
            acc = [np.full(len(long), s, np.uint64) for s in (
                np.uint64(seed) + P1 + P2, np.uint64(seed) + P2, np.uint64(seed), np.uint64(seed) - P1)]
        for k in range(int(stripes[0])):
            live = int(np.searchsorted(-stripes, -k, "left"))
            for lane in range(4):
                read = lanes[at[long[:live]] + 32 * k + 8 * lane]
                acc[lane][:live] = _rotl(acc[lane][:live] + read * P2, 31) * P1
        mixed = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
        for lane in acc:
            mixed = (mixed ^ (_rotl(lane * P2, 31) * P1)) * P1 + P4
        value[long] = mixed
        at[long] += 32 * stripes
    value += size.astype(np.uint64)
    rest = end - at
    for _ in range(3):
        on = np.flatnonzero(rest >= 8)
        value[on] = _rotl(value[on] ^ (_rotl(lanes[at[on]] * P2, 31) * P1), 27) * P1 + P4
        at[on] += 8
        rest[on] -= 8
    on = np.flatnonzero(rest >= 4)
    value[on] = _rotl(value[on] ^ ((lanes[at[on]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at[on] += 4
    rest[on] -= 4
    for _ in range(3):
        on = np.flatnonzero(rest > 0)
        value[on] = _rotl(value[on] ^ ((lanes[at[on]] & np.uint64(0xFF)) * P5), 11) * P1
        at[on] += 1
        rest[on] -= 1
    value = (value ^ (value >> np.uint64(33))) * P2
    value = (value ^ (value >> np.uint64(29))) * P3
    return value ^ (value >> np.uint64(32))
