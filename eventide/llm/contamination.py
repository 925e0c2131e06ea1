"""Benchmark passages inside documents, found by one automaton over all test items.

Texts become sequences of lower-case words.  Every word of the benchmark is
numbered by one character, so a document turns into a short string, and an
Aho-Corasick automaton over the numbered windows finds every occurrence in one
scan.  Positions count words, which lead back to places in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import unused
from eventide.session import ship_package

#: Words in a window; an item with fewer is one window.
WINDOW = 13

#: A benchmark is compiled in blocks of about this much text, one automaton in memory each.
BLOCK_BYTES = 2_000_000

#: A document is contaminated when at least one in so many of its words lies in a benchmark window.
ONE_IN = 20

_OTHER = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_WORDS = bytes.maketrans(_OTHER, b" " * len(_OTHER))
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = ("n_words long, hit_words array<int>, item_ids array<string>, "
         "passages array<struct<start: int, end: int>>")


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().lower().translate(_WORDS).split()


class BenchmarkIndex:
    """The automaton of a block of benchmark items [(item id, text)]."""

    def __init__(self, items: list[tuple[str, str]]):
        windows: dict[str, set[str]] = defaultdict(set)
        self.letter: dict[bytes, str] = {}
        for item, text in items:
            words = words_of(text)
            line = "".join(self.letter.setdefault(w, self._letter(len(self.letter))) for w in words)
            for i in range(max(1, len(line) - WINDOW + 1) if line else 0):
                windows[line[i:i + WINDOW]].add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in windows.items():
            self.automaton.add_word(window, (len(window), found))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    @staticmethod
    def _letter(n: int) -> str:
        return chr(n + 1 if n + 1 < 0xD800 else n + 0x801)  # past the surrogates; 0 is for all other words

    def search(self, text: str | None) -> tuple[int, list[int], set[str]]:
        """Words in the text, numbers of those inside a window, and the items they come from."""
        words = words_of(text)
        if self.empty:
            return len(words), [], set()
        letter = self.letter.get
        line = "".join([letter(w, "\0") for w in words])
        change, items = defaultdict(int), set()
        for last, (length, found) in self.automaton.iter(line):
            change[last - length + 1] += 1
            change[last + 1] -= 1
            items |= found
        places = sorted(change)
        depth = accumulate(change[p] for p in places)
        return len(words), [w for a, b, d in zip(places, places[1:], depth) if d for w in range(a, b)], items


def passages(text: str, hit_words: list[int]) -> list[dict[str, int]]:
    """Character ranges of the original text that runs of hit words cover."""
    hit, out, previous = set(hit_words), [], -2
    for i, m in enumerate(_ORIGINAL_WORD.finditer(text)):
        if i in hit:
            if previous == i - 1:
                out[-1]["end"] = m.end()
            else:
                out.append({"start": m.start(), "end": m.end()})
            previous = i
    return out


def _search(text: Column, before: Column | None, items: list[tuple[str, str]]) -> Column:
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(items)
        for texts, earlier in batches:
            out = []
            for t, old in zip(texts.to_pylist(), earlier.to_pylist()):
                n, hit, found = index.search(t)
                if old:
                    hit, found = sorted({*hit, *old["hit_words"]}), found | {*old["item_ids"]}
                out.append({"n_words": n, "hit_words": hit, "item_ids": sorted(found),
                            "passages": passages(t, hit) if hit else []})
            yield pa.array(out, pa.struct([
                ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("item_ids", pa.list_(pa.string())),
                ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return search(text, F.lit(None).cast("struct<hit_words: array<int>, item_ids: array<string>>")
                  if before is None else before)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out_col: str = "found",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with a struct ``found``: words, hit words, items and passages.

    ``benchmark`` has item_id and text.  Its rows go to the tasks in blocks of
    about ``block_bytes``, so its size is not bounded by a task's memory; each
    further block adds to what the one before has found.  All blocks pass through the
    driver and each adds a step to the plan, which suits benchmarks of some megabytes.  Null texts, on either
    side, have no words.  Repeated items count once.  A column of the input
    named ``out_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "text is not null and item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        docs = docs.withColumn(out_col, _search(F.col(text_col), found, [tuple(r) for r in rows]))
        found = F.struct(F.col(f"{out_col}.hit_words"), F.col(f"{out_col}.item_ids"))
    return docs


def is_contaminated(found: Column) -> Column:
    """Whether the hit words are a large enough share of the document."""
    n_hit = F.size(found["hit_words"])
    return (n_hit > 0) & (n_hit * ONE_IN >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no large share of benchmark passages, all columns kept.

    Each row is judged alone, so repeated rows stay or go together.  An empty table stays empty.
    """
    found = unused(docs, "found")
    return (find_benchmark(docs, benchmark, text_col, found)
            .where(~is_contaminated(F.col(found))).drop(found))
