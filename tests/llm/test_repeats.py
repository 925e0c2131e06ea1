"""Removed bytes against a comparison of all windows."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from eventide.llm import repeats
from eventide.llm.repeats import remove_repeats

N = 400


def plain(texts):
    seen = Counter(t[i:i + N] for t in texts for i in range(len(t) - N + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - N + 1):
            if seen[t[i:i + N]] > 1:
                gone[i:i + N] = [True] * N
        yield bytes(b for b, g in zip(t, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))


def test_removed_bytes(spark):
    rng = random.Random(9)

    def text(n):
        return "".join(rng.choices("abcdé \n", k=n))

    shared = [text(n) for n in (380, 399, 400, 401, 450, 700, 1500)]
    texts = [text(rng.randint(0, 200)) + s + text(rng.randint(0, 900)) for s in shared for _ in range(3)]
    texts += [text(300) + shared[5][a:a + 420] + shared[6][a:a + 500] + text(50) for a in (0, 13, 100, 251)]
    texts += [texts[0], texts[-1], texts[-1], "x" * 399, "y" * 1000, "ab" * 300, text(2000), "", shared[5][:400], text(3000) * 2]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    want = Counter((r[0], *p) for r, p in zip(rows, plain([(r[1] or "").encode() for r in rows])))
    got = remove_repeats(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), len(r.removed)) for r in got) == want
    assert remove_repeats(docs.limit(0)).count() == 0


def test_an_anchor_shared_out_over_slices(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 4)
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choices("abcdefgh \n", k=n))

    phrase = text(390)
    texts = [text(300) + phrase + tail + text(300) for tail in (text(rng.randint(10, 14)) for _ in range(20)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = dict(enumerate(plain([t.encode() for t in texts])))
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs).collect()} == want


def test_memory_is_the_same_for_any_number_of_texts_around_an_anchor():
    rng = random.Random(5)
    extents = [rng.randbytes(736) for _ in range(5000)]
    batch = pa.RecordBatch.from_pydict({"extent": pa.array(range(5000), pa.int64()), "first": pa.array([0] * 5000, pa.int32()),
                                        "anchor": pa.array([336] * 5000, pa.int32()), "bytes": extents})
    tracemalloc.start()
    rows = sum(part.num_rows for part in repeats._stretches(iter([batch] * 4), 20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4 * 5000 * 17
    assert peak < 100e6


def test_a_passage_amid_many_different_texts(spark):
    rng = random.Random(8)

    def text(n):
        return "".join(rng.choices("abcdefgh \n", k=n))

    phrase = text(700)
    cuts = [(rng.randint(0, 330), rng.randint(370, 700)) for _ in range(150)]
    texts = [text(rng.randint(0, 300)) + phrase[a:b] + text(rng.randint(0, 300)) for a, b in cuts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = dict(enumerate(plain([t.encode() for t in texts])))
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs).collect()} == want
