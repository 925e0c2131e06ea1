"""Token counts of texts under a byte-level BPE vocabulary, without making token ids."""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package

#: How byte-level BPE splits a text into the pieces that merges never cross.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Counts of at most so many distinct pieces are remembered by a task.
REMEMBERED = 600_000


@functools.cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_pairs(symbols: list[str | None], rank: Callable[[str, str], float | None]) -> int:
    """Merge adjacent symbols in place by rank, lowest first, and count the merges.

    The heap gives the adjacent pair of lowest rank, the leftmost of equals;
    the linked list gives its neighbours.  A popped pair that earlier merges
    have changed is passed over.  A merged symbol stands at its first place,
    the places after it become None.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
            if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], symbols[j] = joined, _ = left + right, None
        k = after[i] = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (r := rank(joined, symbols[k])) is not None:
                heapq.heappush(heap, (r, i, joined, symbols[k]))
        h = before[i]
        if h >= 0 and (r := rank(symbols[h], joined)) is not None:
            heapq.heappush(heap, (r, h, symbols[h], joined))
    return merges


class Counts(dict):
    """Token counts of pieces, worked out when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self.rank = lambda left, right: ranks.get((left, right))
        self.symbol = byte_symbols()

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        symbols = [self.symbol[b] for b in piece.encode()]
        self[piece] = n = len(symbols) - merge_pairs(symbols, self.rank)
        return n


@functools.lru_cache(1)
def load_vocabulary(definition: str) -> tuple[Counts, list[str]]:
    """Counts under a vocabulary, and the special strings that are one token wherever they stand."""
    model = json.loads(definition)
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
    return (Counts({tuple(m): rank for rank, m in enumerate(merges)}),
            [t["content"] for t in model.get("added_tokens") or []])


def token_counts(spark: SparkSession, text: Column, definition: str) -> Column:
    """Tokens of a text column (long), as the vocabulary's own library counts them.

    ``definition`` is the content of a byte-level BPE ``tokenizer.json``.
    Whole texts are counted, without begin or end tokens; null and empty
    texts have none.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, special = load_vocabulary(shared.value)
        pieces = regex.compile(SPLIT).findall
        parts = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        for texts in batches:
            sums = []
            for t in texts.to_pylist():
                t = t or ""
                sums.append(len(parts.findall(t))
                            + sum(sum(map(counts.__getitem__, pieces(p))) for p in parts.split(t)))
            yield pa.array(sums, pa.int64())

    return count(text)
