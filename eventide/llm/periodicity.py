"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words in which each word equals the one a period
earlier, and which no neighbouring word extends.  Runs of at least four
periods are found by catching squares: every completed block of 2^k words is a
catcher, and while the words after it are appended, the suffix of 2^k words is
compared with it after each word, up to twice the block's length away.  An
equal suffix is the middle of a square, and neighbouring squares of one period
merge into a run.  Shorter periods are settled first, so that a longer period
made of them is not reported again.

The comparisons of a whole buffer of words are made together, on hashes of
all blocks: a text of n words costs n comparisons for each power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import buffers, shingles, xxh64
from eventide.session import ship_package

#: A run holds its period so many times, and so many words, at least.
LEAST_TIMES, LEAST_WORDS = 4, 6

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>"

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _own(at: np.ndarray, level: int) -> np.ndarray:
    """Values that equal no other, for places where no block of words starts."""
    return _mixed(at.astype(np.uint64) + np.uint64(level + 1 << 40))


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in an array of word hashes, by start and period.

    The array ends in a hash that occurs nowhere else, and has such hashes
    between texts.  ``longest`` is the number of words of the longest text.
    """
    n = len(words)
    blocks = [words]  # blocks[k][i]: hash of the 2^k words from i on
    runs = np.zeros((3, 0), np.int64)
    size = 1
    while size * LEAST_TIMES <= longest:
        level = len(blocks) - 1
        caught = np.flatnonzero(blocks[level][size:] == np.repeat(blocks[level][::size], size)[:n - size]) + size
        catcher = (caught // size - 1) * size
        if len(caught) and runs.shape[1]:  # a square inside a run of a shorter period belongs to that run
            reach = np.zeros(n, np.int64)
            np.maximum.at(reach, runs[0], runs[0] + runs[1])
            new = np.maximum.accumulate(reach)[catcher] < caught + size
            caught, catcher = caught[new], catcher[new]
        if len(caught):
            runs = np.concatenate((runs, _merge_squares(blocks, catcher, caught - catcher)), axis=1)
        joint = _own(np.arange(n), level)
        joint[:n - size] = _mixed(blocks[level][:-size] * MIX + blocks[level][size:])
        blocks.append(joint)
        size *= 2
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _merge_squares(blocks: list[np.ndarray], catcher: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs that squares belong to: neighbours of one period are joined, then both ends extended."""
    size = 1 << len(blocks) - 1
    order = np.lexsort((catcher, period))
    catcher, period = catcher[order], period[order]
    begins = np.ones(len(order), bool)
    begins[1:] = (period[1:] != period[:-1]) | (catcher[1:] != catcher[:-1] + size)
    first = np.flatnonzero(begins)
    left, period = catcher[first], period[first]
    right = catcher[np.append(first[1:], len(order)) - 1] + size
    last = len(blocks[0]) - 1
    for level in range(len(blocks) - 2, -1, -1):  # less than a block is left to gain on either side
        step, hashes = 1 << level, blocks[level]
        right += step * (hashes[np.minimum(right, last)] == hashes[np.minimum(right + period, last)])
        back = np.maximum(left - step, 0)
        left -= step * ((left >= step) & (hashes[back] == hashes[back + period]))
    length = right - left + period
    keep = (length >= LEAST_WORDS) & (length >= LEAST_TIMES * period)
    return np.stack((left[keep], length[keep], period[keep]))


def _runs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, length, period) of the runs of texts whose words stand one space apart."""
    data, start, end, text = shingles(texts, 1)
    counts = np.bincount(text, minlength=len(texts))
    words = _own(np.arange(len(text) + len(texts)), 0)
    words[np.arange(len(text)) + text] = xxh64(data, start, end)
    begin = np.cumsum(counts + 1) - counts - 1
    found, length, period = find_runs(words, int(counts.max(initial=0)))
    of = np.searchsorted(begin, found, "right") - 1
    return of, found - begin[of], length, period


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text without what runs repeat after their first period."""
    words = text.split(b" ")
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period:start + length] = b"\1" * (length - period)
    return b" ".join([w for w, gone in zip(words, dropped) if not gone])


def periodic_runs(spark: SparkSession, text: Column) -> Column:
    """All runs of each whole text, and the text with every run cut to its first period.

    Words are what stands between white space (space and the five ASCII
    controls after tab); runs count words from 0 and are ordered by start, then
    period.  In ``kept`` the words stand one space apart.  Null and empty texts
    have no runs and keep an empty string.  Each row is judged alone, so
    repeated rows give equal results.  A text's words take about 100 bytes
    each while it is searched.
    """
    ship_package(spark)

    @F.arrow_udf(RUNS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            kept, counts, columns = [], [], []
            for part in buffers(batch.to_pylist(), lower=False):
                of, *runs = _runs_of(part)
                counts.append(np.bincount(of, minlength=len(part)))
                columns.append(runs)
                mine: dict[int, list[tuple[int, int, int]]] = {}
                for number, *run in zip(of.tolist(), *(c.tolist() for c in runs)):
                    mine.setdefault(number, []).append(run)
                kept += [_collapsed(t, mine[i]) if i in mine else t for i, t in enumerate(part)]
            ends = np.concatenate(([0], *counts)).cumsum().astype(np.int32)
            flat = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns)] or [pa.array([], pa.int64())] * 3
            runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(flat, ["start", "length", "period"]))
            yield pa.StructArray.from_arrays([runs, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "kept"])

    return found(text)
