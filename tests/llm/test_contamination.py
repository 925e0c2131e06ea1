"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from eventide.llm.contamination import drop_contaminated, find_benchmark, is_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    have, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for i in range(max(1, len(w) - 12) if w else 0):
            window = w[i:i + 13]
            for j in range(len(have) - len(window) + 1):
                if have[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
    return len(have), sorted(hit), sorted(found)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(4)
    pool = ["a", "B", "été", "x1", "Yes", "no"]
    items = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=n))) for i, n in enumerate([3, 13, 14, 20, 40, 0, 5, 14])]
    items += [(10, "short ITEM"), (10, "short ITEM"), (11, None), (None, "no id"), (2, "one more text of item two")]
    texts = [" - ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [f"before {t} after" for _, t in items if t] + [None, "", "short item", "a short, item? " * 50, "\x00[]{}"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = [i for i in items if i[0] is not None]
    for block in (2_000_000, 60):
        for r in find_benchmark(docs, bench, block_bytes=block).collect():
            assert (r.found.n_words, r.found.hit_words, r.found.item_ids) == plain(r.text, known)
            covered = sum(len(words(r.text[p.start:p.end])) for p in r.found.passages)
            assert covered == len(r.found.hit_words)
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts)
                                                  if not (h := plain(t, known))[1] or 20 * len(h[1]) < h[0]}
    found = find_benchmark(docs, bench.limit(0))
    assert found.where(is_contaminated(found.found)).count() == 0
